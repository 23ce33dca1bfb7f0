-- The share of each signup month's customers with more than one completed order.
WITH buyers AS (
    SELECT customer_id, count(*) > 1 AS came_back FROM orders WHERE status IN ('paid', 'shipped') GROUP BY customer_id
)
SELECT date_format(to_date(signup_date), 'yyyy-MM') AS cohort_month,
       count(*) AS total_customers,
       count_if(came_back) AS repeat_customers,
       CAST((100000 * count_if(came_back)) div count(*) * 0.001 AS DECIMAL(5, 2)) AS repeat_rate_pct
FROM customers LEFT JOIN buyers USING (customer_id)
GROUP BY ALL
ORDER BY cohort_month DESC
