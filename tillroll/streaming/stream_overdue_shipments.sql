WITH paid AS (
    SELECT order_id, min(changed_at) AS paid_at, paid_at + INTERVAL 48 HOUR AS due_at
    FROM shop_order_changes WHERE status = 'paid' AND op <> 'delete'
    GROUP BY order_id
), followed AS (
    SELECT *, (SELECT min(changed_at) FROM shop_order_changes
               WHERE order_id = paid.order_id AND changed_at >= paid_at
                 AND (op = 'delete' OR status IN ('shipped', 'cancelled', 'returned'))) AS closed_at
    FROM paid
)
SELECT * FROM followed
WHERE due_at < (SELECT max(changed_at) FROM shop_order_changes) AND (closed_at IS NULL OR closed_at > due_at)
