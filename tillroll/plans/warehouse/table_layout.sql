SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS order_count,
       count(order_item_id) AS line_count, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS line_revenue
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
GROUP BY ALL
