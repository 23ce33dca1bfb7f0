WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, if(op = 'delete', 'deleted', status) AS state
    FROM shop_order_changes
    WHERE state IS NOT NULL
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
), steps AS (
    SELECT order_id, lag(state) OVER in_time AS from_status, state AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_time)) // 1000000 AS seconds
    FROM starts
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS order_count,
       list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(90 * count(*) + 99) // 100] AS p90_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
