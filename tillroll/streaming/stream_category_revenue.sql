SELECT strftime(order_date, '%Y-%m') AS month, category, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items)
JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
JOIN shop_products USING (product_id)
WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL
GROUP BY ALL
