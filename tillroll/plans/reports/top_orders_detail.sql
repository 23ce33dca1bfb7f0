SELECT order_id, buyer.name AS customer_name, email AS customer_email, country AS customer_country,
       string_agg(product.name, ', ' ORDER BY order_item_id) AS product_names,
       count(DISTINCT product_id) AS product_count, order_date, status, total_amount AS order_total
FROM (SELECT DISTINCT * FROM shop_order_items)
JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
JOIN shop_products product USING (product_id)
JOIN shop_customers buyer USING (customer_id)
WHERE status IN ('paid', 'shipped')
GROUP BY ALL
ORDER BY order_total DESC NULLS LAST, order_id
LIMIT 10
