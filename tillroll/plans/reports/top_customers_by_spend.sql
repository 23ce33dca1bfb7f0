SELECT customer_id, name, email, country,
       sum(total_amount)::DECIMAL(18, 2) AS total_spend, count(*) AS order_count
FROM (SELECT DISTINCT * FROM shop_orders)
JOIN shop_customers USING (customer_id)
WHERE status IN ('paid', 'shipped') AND order_date >= TIMESTAMP '2024-11-15'
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST, customer_id
LIMIT 10
