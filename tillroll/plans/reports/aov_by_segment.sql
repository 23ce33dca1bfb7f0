WITH segments AS (
    SELECT if(is_premium = 'True', 'Premium', 'Regular') AS customer_segment,
           count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           nullif(count(total_amount), 0) AS priced, (sum(total_amount) * 100)::BIGINT AS cents
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE status IN ('paid', 'shipped')
    GROUP BY ALL
)
SELECT customer_segment, total_orders, unique_customers,
       (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       (cents * 0.01)::DECIMAL(18, 2) AS total_revenue
FROM segments
ORDER BY avg_order_value DESC NULLS LAST, customer_segment
