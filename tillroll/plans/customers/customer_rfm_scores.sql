WITH buyers AS (
    SELECT customer_id, (DATE '2025-11-15' - max(order_date)::DATE)::INT AS recency_days, count(*) AS frequency,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS monetary
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE status IN ('paid', 'shipped') AND order_date < TIMESTAMP '2025-11-15'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
