-- The average completed order of premium and of regular customers.
WITH buyers AS (
    SELECT customer_id, count(*) AS placed, count(total_amount) AS priced, sum(total_amount) AS spend
    FROM orders
    WHERE status IN ('paid', 'shipped')
    GROUP BY customer_id
)
SELECT if(is_premium, 'Premium', 'Regular') AS customer_segment,
       sum(placed) AS total_orders,
       count(*) AS unique_customers,
       CAST((1000 * sum(spend)) div nullif(sum(priced), 0) * 0.001 AS DECIMAL(18, 2)) AS avg_order_value,
       CAST(sum(spend) AS DECIMAL(18, 2)) AS total_revenue
FROM buyers JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY avg_order_value DESC, customer_segment
