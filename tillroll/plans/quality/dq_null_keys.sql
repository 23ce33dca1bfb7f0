SELECT 'orders' AS table_name, count(*) AS null_rows FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'order_items', count(*) FROM shop_order_items WHERE order_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'reviews', count(*) FROM shop_reviews WHERE product_id IS NULL OR customer_id IS NULL
