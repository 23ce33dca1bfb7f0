WITH counts AS (
    SELECT product_id, category, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    GROUP BY ALL
), rated AS (
    SELECT *, (sum(returned_orders) OVER peers - returned_orders + 1) / (sum(total_orders) OVER peers - total_orders + 2) AS rate
    FROM counts
    WINDOW peers AS (PARTITION BY category)
)
SELECT product_id, category, total_orders, returned_orders, total_orders * rate AS expected_returns,
       (returned_orders - expected_returns) / sqrt(expected_returns * (1 - rate)) AS z_score
FROM rated
WHERE returned_orders > expected_returns
