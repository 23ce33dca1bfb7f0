WITH purchases AS (
    SELECT customer_id, product_id, order_date, max(order_id) AS order_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status IN ('paid', 'shipped', 'returned') AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT review_id, order_id IS NOT NULL AS is_verified, order_id,
       (created_at::DATE - order_date::DATE)::INT AS days_after_purchase
FROM (SELECT DISTINCT * FROM shop_reviews) r
ASOF LEFT JOIN purchases p ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND created_at >= order_date
