WITH purchases AS (
    SELECT DISTINCT customer_id, category, order_date
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
), spans AS (
    SELECT customer_id, category, min(order_date) AS first_at, max(order_date) AS last_at FROM purchases GROUP BY ALL
), followed AS (
    SELECT a.customer_id, a.category AS first_category, b.category AS second_category, c.category AS third_category
    FROM purchases b
    JOIN spans a ON a.customer_id = b.customer_id AND a.first_at < b.order_date
    JOIN spans c ON c.customer_id = b.customer_id AND c.last_at > b.order_date
    UNION
    SELECT a.customer_id, a.category, b.category, NULL
    FROM spans a JOIN spans b ON a.customer_id = b.customer_id AND a.first_at < b.last_at
)
SELECT first_category, second_category, third_category, count(*) AS customer_count
FROM followed
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(DISTINCT customer_id) FROM purchases)
