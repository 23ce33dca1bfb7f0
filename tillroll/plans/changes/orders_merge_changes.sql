WITH deciding AS (
    SELECT * FROM shop_order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, customer_id, order_date, status, total_amount, shipping_country, change_id AS last_change_id
FROM deciding WHERE op <> 'delete'
UNION
SELECT order_id, customer_id, order_date, status, total_amount, shipping_country, NULL
FROM shop_orders ANTI JOIN deciding USING (order_id)
