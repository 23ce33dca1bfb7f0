WITH timeline AS (
    SELECT change_id, order_id, op, changed_at,
           struct_pack(customer_id, order_date, status, total_amount, shipping_country) AS state
    FROM (FROM shop_order_changes UNION BY NAME FROM shop_orders)
), steps AS (
    SELECT *, lag(op IS DISTINCT FROM 'delete', 1, false) OVER in_time AS existed, lag(state) OVER in_time AS earlier
    FROM timeline
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT change_id, order_id,
       CASE WHEN op = 'insert' THEN if(existed, 'existing_order', NULL)
            WHEN NOT existed THEN 'missing_order'
            WHEN op <> 'delete' AND state IS NOT DISTINCT FROM earlier THEN 'no_effect' END AS rule
FROM steps
WHERE change_id IS NOT NULL AND rule IS NOT NULL
