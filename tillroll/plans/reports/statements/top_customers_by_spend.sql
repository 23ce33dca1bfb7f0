-- The ten customers who spent most on completed orders in the last twelve months.
WITH spend AS (
    SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_spend, count(*) AS order_count
    FROM orders
    WHERE status IN ('paid', 'shipped')
      AND order_date >= date_add(add_months(trunc(:as_of, 'month'), -12), day(:as_of) - 1)
    GROUP BY customer_id
)
SELECT customer_id, name, email, country, total_spend, order_count
FROM spend JOIN customers USING (customer_id)
ORDER BY total_spend DESC, customer_id
LIMIT 10
