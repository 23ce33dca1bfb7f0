SELECT strftime(order_date, '%Y-%m') AS month, category, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items)
JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
JOIN shop_products USING (product_id)
WHERE status IN ('paid', 'shipped') AND order_date >= TIMESTAMP '2025-05-15'
GROUP BY ALL
ORDER BY month DESC, revenue DESC NULLS LAST, category NULLS LAST
