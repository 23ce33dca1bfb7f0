WITH deciding AS (
    SELECT * FROM shop_order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), sides AS (
    SELECT -1 AS side, order_id, order_date, status, total_amount FROM shop_orders
    UNION SELECT 1, order_id, order_date, status, total_amount FROM shop_orders ANTI JOIN deciding USING (order_id)
    UNION SELECT 1, order_id, order_date, status, total_amount FROM deciding WHERE op <> 'delete'
)
SELECT order_date::DATE AS order_day, count(*) FILTER (side = 1) AS order_count,
       coalesce(sum(total_amount) FILTER (side = 1), 0)::DECIMAL(18, 2) AS revenue,
       sum(side)::BIGINT AS order_count_change,
       coalesce(sum(side * total_amount), 0)::DECIMAL(18, 2) AS revenue_change
FROM sides
WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL
GROUP BY ALL
