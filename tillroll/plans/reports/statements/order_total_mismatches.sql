-- Orders whose stated total is more than a cent from the sum of their lines.
WITH worth AS (
    SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(18, 2)) AS calculated_total
    FROM order_items
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, total_amount AS order_total, calculated_total,
       CAST(abs(total_amount - calculated_total) AS DECIMAL(18, 2)) AS difference
FROM orders JOIN worth USING (order_id)
WHERE abs(total_amount - calculated_total) > 0.01
ORDER BY difference DESC, order_id
