WITH states AS (
    SELECT order_id, changed_at, change_id, if(op = 'delete', 'deleted', status) AS status FROM shop_order_changes
    UNION SELECT order_id, NULL, NULL, status FROM shop_orders
), starts AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT order_id, (row_number() OVER periods)::INT AS version, status, changed_at AS valid_from,
       lead(changed_at) OVER periods AS valid_to, lead(changed_at) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
