SELECT fk_column, key_value, count(*) AS violations
FROM (
    SELECT 'orders.customer_id' AS fk_column, customer_id AS key_value
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'order_items.order_id', order_id::TEXT
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items.product_id', product_id::TEXT
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'reviews.product_id', product_id::TEXT
    FROM shop_reviews ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'reviews.customer_id', customer_id
    FROM shop_reviews ANTI JOIN shop_customers USING (customer_id)
)
GROUP BY ALL
