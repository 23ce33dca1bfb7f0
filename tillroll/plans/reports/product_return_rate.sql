WITH holdings AS (
    SELECT DISTINCT product_id, order_id, status FROM shop_order_items JOIN shop_orders USING (order_id)
)
SELECT product_id, name, category,
       count(*) AS total_orders, count(*) FILTER (status = 'returned') AS returned_orders,
       ((20000 * returned_orders + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(5, 2) AS return_rate_pct
FROM holdings JOIN shop_products USING (product_id)
GROUP BY product_id, name, category
HAVING returned_orders > 0
ORDER BY return_rate_pct DESC, returned_orders DESC, product_id
LIMIT 10
