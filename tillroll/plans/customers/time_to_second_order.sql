WITH buyers AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, list(order_date::DATE ORDER BY order_date) AS days
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE status IN ('paid', 'shipped') AND order_date < '2025-11-15'
    GROUP BY customer_id, signup_date
), waits AS (
    SELECT cohort_month, coalesce(days[2], DATE '2025-11-15') - days[1] AS wait_days, len(days) > 1 AS finished FROM buyers
), counts AS (
    SELECT cohort_month, wait_days,
           sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY wait_days DESC) AS at_risk,
           count(*) FILTER (finished) AS repeat_customers, count(*) FILTER (NOT finished) AS still_waiting
    FROM waits GROUP BY cohort_month, wait_days
)
SELECT *, 1 - product(1 - repeat_customers / at_risk) OVER (PARTITION BY cohort_month ORDER BY wait_days) AS repeat_share
FROM counts
