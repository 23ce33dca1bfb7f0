-- The ten products with the highest share of returned orders.
WITH holdings AS (
    SELECT DISTINCT order_id, product_id, status = 'returned' AS returned FROM order_items JOIN orders USING (order_id)
), counts AS (
    SELECT product_id, count(*) AS total_orders, count_if(returned) AS returned_orders FROM holdings GROUP BY product_id
)
SELECT product_id, name, category, total_orders, returned_orders,
       CAST((100000 * returned_orders) div total_orders * 0.001 AS DECIMAL(5, 2)) AS return_rate_pct
FROM counts JOIN products USING (product_id)
WHERE returned_orders > 0
ORDER BY return_rate_pct DESC, returned_orders DESC, product_id
LIMIT 10
