SELECT order_date::DATE - days_back::INT AS period_start, shipping_country, count(*) AS order_count,
       count(*) FILTER (status = 'returned') AS returned_orders,
       coalesce(sum(total_amount) FILTER (status IN ('paid', 'shipped')), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL), range(7) AS week (days_back)
GROUP BY ALL
