WITH gaps AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS burst
    FROM gaps
)
SELECT customer_id, min(order_date) AS first_order_at, max(order_date) AS last_order_at, count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS burst_value
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) > 1
