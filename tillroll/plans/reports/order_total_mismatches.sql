WITH worth AS (
    SELECT order_id, sum(quantity * unit_price)::DECIMAL(18, 2) AS calculated_total
    FROM (SELECT DISTINCT * FROM shop_order_items)
    GROUP BY ALL
)
SELECT DISTINCT order_id, customer_id, order_date, total_amount AS order_total, calculated_total,
       abs(total_amount - calculated_total)::DECIMAL(18, 2) AS difference
FROM shop_orders JOIN worth USING (order_id)
WHERE difference > 0.01
ORDER BY difference DESC, order_id
