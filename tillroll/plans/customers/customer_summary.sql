WITH completed AS (
    SELECT DISTINCT * FROM shop_orders WHERE status IN ('paid', 'shipped')
), lines AS (
    SELECT DISTINCT order_item_id, customer_id, product_id, category
    FROM shop_order_items JOIN completed USING (order_id) JOIN shop_products USING (product_id)
)
SELECT c.customer_id, count(order_id) AS completed_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_spend,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at,
       (SELECT count(DISTINCT order_id) FROM shop_orders WHERE customer_id = c.customer_id AND status = 'returned')
           AS returned_orders,
       (SELECT count(DISTINCT product_id) FROM lines WHERE customer_id = c.customer_id) AS distinct_products,
       (SELECT category FROM lines WHERE customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS favourite_category,
       (SELECT count(DISTINCT review_id) FROM shop_reviews WHERE customer_id = c.customer_id) AS review_count
FROM shop_customers c LEFT JOIN completed ON completed.customer_id = c.customer_id
GROUP BY c.customer_id
