SELECT order_id, count(quantity * unit_price) AS priced_lines,
       coalesce(sum(quantity * unit_price), any_value(total_amount))::DECIMAL(18, 2) AS total_amount
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
GROUP BY order_id
