WITH members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers
)
SELECT cohort_month, date_diff('month', signup_date, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM members JOIN (SELECT DISTINCT * FROM shop_orders) USING (customer_id)
WHERE status IN ('paid', 'shipped') AND month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
