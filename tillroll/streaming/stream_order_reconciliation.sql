WITH lines AS (
    SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS worth
    FROM (SELECT DISTINCT * FROM shop_order_items WHERE order_id IS NOT NULL)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN is_order IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN abs(total_amount - coalesce(worth, 0)) > 0.01 THEN 'mismatch' END AS problem,
       total_amount AS order_total, coalesce(worth, 0)::DECIMAL(18, 2) AS line_total, coalesce(n, 0) AS line_count
FROM (SELECT DISTINCT order_id, total_amount, true AS is_order FROM shop_orders) FULL JOIN lines USING (order_id)
WHERE problem IS NOT NULL
