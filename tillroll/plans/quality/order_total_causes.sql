WITH worth AS (
    SELECT order_id, sum(quantity * unit_price) AS line_total, list(quantity * unit_price) AS revenues
    FROM (SELECT DISTINCT * FROM shop_order_items)
    GROUP BY order_id
)
SELECT order_id, total_amount AS current_total, coalesce(line_total, 0)::DECIMAL(18, 2) AS calculated_total,
       CASE WHEN line_total IS NULL THEN 'no_priced_lines'
            WHEN total_amount = 0 THEN 'placeholder'
            WHEN total_amount = -line_total THEN 'wrong_sign'
            WHEN total_amount = 100 * line_total THEN 'in_cents'
            WHEN list_contains(revenues, line_total - total_amount) THEN 'line_left_out'
            WHEN list_contains(revenues, total_amount - line_total) THEN 'line_counted_twice'
            WHEN abs(total_amount - line_total) < 1 THEN 'small_change'
            ELSE 'unexplained' END AS cause
FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN worth USING (order_id)
WHERE abs(total_amount - coalesce(line_total, 0)) > 0.01
