SELECT order_id, total_amount AS current_total,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS calculated_total
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
GROUP BY order_id, total_amount
HAVING abs(current_total - calculated_total) > 0.01
