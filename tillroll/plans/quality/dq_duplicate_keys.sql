SELECT key_column, key_value, count(*) AS occurrences
FROM (
    SELECT 'customers.customer_id' AS key_column, customer_id AS key_value FROM shop_customers
    UNION ALL SELECT 'products.product_id', product_id::TEXT FROM shop_products
    UNION ALL SELECT 'products.sku', sku FROM shop_products
    UNION ALL SELECT 'orders.order_id', order_id::TEXT FROM shop_orders
    UNION ALL SELECT 'order_items.order_item_id', order_item_id::TEXT FROM shop_order_items
    UNION ALL SELECT 'reviews.review_id', review_id::TEXT FROM shop_reviews
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
