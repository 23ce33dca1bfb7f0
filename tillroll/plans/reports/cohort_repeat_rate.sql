WITH repeaters AS (
    SELECT customer_id AS repeater FROM shop_orders
    WHERE status IN ('paid', 'shipped')
    GROUP BY ALL
    HAVING count(DISTINCT order_id) > 1
)
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       count(*) AS total_customers, count(repeater) AS repeat_customers,
       ((20000 * count(repeater) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS repeat_rate_pct
FROM shop_customers LEFT JOIN repeaters ON repeater = customer_id
GROUP BY ALL
ORDER BY cohort_month DESC NULLS LAST
