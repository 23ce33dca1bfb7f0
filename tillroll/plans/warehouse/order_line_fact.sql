SELECT DISTINCT order_item_id, line.order_id, line.product_id, order_date, status,
       coalesce(status IN ('paid', 'shipped'), false) AS is_completed,
       o.customer_id, country AS customer_country,
       CASE WHEN is_premium = 'True' THEN 'Premium' WHEN c.customer_id IS NOT NULL THEN 'Regular' END
           AS customer_segment,
       category, quantity, unit_price,
       (quantity * unit_price)::DECIMAL(18, 2) AS line_revenue, (quantity * cost)::DECIMAL(18, 2) AS line_cost
FROM shop_order_items line
LEFT JOIN shop_orders o ON o.order_id = line.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = line.product_id
