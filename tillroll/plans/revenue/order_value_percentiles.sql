WITH segments AS (
    SELECT if(is_premium = 'True', 'Premium', 'Regular') AS customer_segment, count(*) AS order_count,
           list(total_amount ORDER BY total_amount) AS totals
    FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)
    WHERE status IN ('paid', 'shipped') AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT customer_segment, order_count,
       totals[(25 * order_count + 99) // 100] AS p25, totals[(50 * order_count + 99) // 100] AS p50,
       totals[(75 * order_count + 99) // 100] AS p75, totals[(90 * order_count + 99) // 100] AS p90,
       totals[(99 * order_count + 99) // 100] AS p99
FROM segments
