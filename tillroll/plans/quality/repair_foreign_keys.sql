WITH orders AS (SELECT DISTINCT * FROM shop_orders),
lines AS (SELECT DISTINCT * FROM shop_order_items),
reviews AS (SELECT DISTINCT * FROM shop_reviews),
mentions (table_name, key_value, moment, worth) AS (
    SELECT 'customers', customer_id, order_date, NULL FROM orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'customers', customer_id, created_at, NULL FROM reviews ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'products', product_id::TEXT, created_at, NULL FROM reviews ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'products', product_id::TEXT, order_date, NULL
              FROM lines LEFT JOIN orders USING (order_id) ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'orders', order_id::TEXT, NULL, coalesce(quantity * unit_price, 0)
              FROM lines ANTI JOIN orders USING (order_id)
)
SELECT table_name, key_value, count(*) AS child_rows, min(moment) AS first_seen_at, sum(worth) AS total_amount
FROM mentions WHERE key_value IS NOT NULL GROUP BY ALL
