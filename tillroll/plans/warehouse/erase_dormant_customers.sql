WITH activity (customer_id, moment) AS (
    SELECT customer_id, signup_date FROM shop_customers
    UNION ALL SELECT customer_id, order_date FROM shop_orders
    UNION ALL SELECT customer_id, created_at FROM shop_reviews
),
dormant AS (
    SELECT customer_id, 'erased' AS heir FROM activity SEMI JOIN shop_customers USING (customer_id)
    WHERE customer_id <> 'erased' GROUP BY customer_id HAVING max(moment) < TIMESTAMP '2024-11-15'
)
SELECT 'customers' AS table_name, customer_id AS key_value, customer_id
FROM shop_customers ANTI JOIN dormant USING (customer_id)
UNION SELECT 'customers', 'erased', 'erased'
UNION SELECT 'orders', order_id::TEXT, coalesce(heir, customer_id) FROM shop_orders LEFT JOIN dormant USING (customer_id)
UNION SELECT 'reviews', review_id::TEXT, customer_id FROM shop_reviews ANTI JOIN dormant USING (customer_id)
