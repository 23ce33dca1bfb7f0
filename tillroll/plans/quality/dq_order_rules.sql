SELECT order_id, 'unknown_status' AS rule FROM shop_orders
WHERE status NOT IN ('pending', 'paid', 'shipped', 'cancelled', 'returned')
UNION SELECT order_id, 'line_count' FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id HAVING count(DISTINCT order_item_id) NOT BETWEEN 1 AND 6
UNION SELECT order_id, 'repeated_product' FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY order_id, product_id HAVING count(DISTINCT order_item_id) > 1
UNION SELECT order_id, 'quantity_range' FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE quantity NOT BETWEEN 1 AND 5
UNION SELECT order_id, 'other_country' FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE shipping_country <> country
UNION SELECT order_id, 'before_signup' FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE order_date < signup_date
