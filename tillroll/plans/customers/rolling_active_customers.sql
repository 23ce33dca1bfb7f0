WITH visits AS (
    SELECT DISTINCT customer_id, order_date::DATE AS visited
    FROM shop_orders WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_day, count(DISTINCT customer_id) FILTER (visited = order_day) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (visited > order_day - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT DISTINCT visited AS order_day FROM visits)
JOIN visits ON visited BETWEEN order_day - 29 AND order_day
GROUP BY ALL
