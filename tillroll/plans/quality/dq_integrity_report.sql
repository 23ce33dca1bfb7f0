WITH wrong AS (
    SELECT order_id
    FROM (SELECT DISTINCT * FROM shop_orders)
    LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
    GROUP BY order_id, total_amount
    HAVING abs(total_amount - coalesce(sum(quantity * unit_price), 0)) > 0.01
), checks (check_name, subject, value) AS (
    SELECT 'row_count', 'customers', count(*) FROM shop_customers
    UNION ALL SELECT 'row_count', 'products', count(*) FROM shop_products
    UNION ALL SELECT 'row_count', 'orders', count(*) FROM shop_orders
    UNION ALL SELECT 'row_count', 'order_items', count(*) FROM shop_order_items
    UNION ALL SELECT 'row_count', 'reviews', count(*) FROM shop_reviews
    UNION ALL SELECT 'null_keys', 'orders', count(*) FILTER (customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'null_keys', 'order_items', count(*) FILTER (order_id IS NULL OR product_id IS NULL)
    FROM shop_order_items
    UNION ALL SELECT 'null_keys', 'reviews', count(*) FILTER (product_id IS NULL OR customer_id IS NULL)
    FROM shop_reviews
    UNION ALL SELECT 'orphans', 'orders.customer_id', count(*)
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'orphans', 'order_items.order_id', count(*)
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'orphans', 'order_items.product_id', count(*)
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'orphans', 'reviews.product_id', count(*)
    FROM shop_reviews ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'orphans', 'reviews.customer_id', count(*)
    FROM shop_reviews ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'wrong_totals', 'orders', count(*) FROM wrong
)
SELECT * FROM checks WHERE check_name <> 'orphans' OR value > 0
