WITH deciding AS (
    SELECT * FROM shop_order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT status, shipping_country, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS order_value
FROM (
    SELECT order_id, status, shipping_country, total_amount FROM deciding WHERE op <> 'delete'
    UNION SELECT order_id, status, shipping_country, total_amount FROM shop_orders ANTI JOIN deciding USING (order_id)
)
GROUP BY ALL
