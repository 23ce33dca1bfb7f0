WITH contents AS (
    SELECT order_id,
           list(struct_pack(order_item_id, product_id, product_name := name, quantity, unit_price)
                ORDER BY order_item_id) AS lines
    FROM (SELECT DISTINCT * FROM shop_order_items) LEFT JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT order_id, order_date, status, total_amount, customer, coalesce(lines, []) AS lines
FROM (SELECT DISTINCT * FROM shop_orders)
LEFT JOIN (SELECT customer_id, struct_pack(name, email, country) AS customer FROM shop_customers) USING (customer_id)
LEFT JOIN contents USING (order_id)
