WITH daily AS (
    SELECT category, order_date::DATE AS order_day, sum(quantity * unit_price) AS takings
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM daily GROUP BY category
)
SELECT c.category, c.order_day,
       coalesce(sum(takings) FILTER (d.order_day = c.order_day), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(takings) FILTER (d.order_day > c.order_day - 7), 0)::DECIMAL(18, 2) AS revenue_7d,
       coalesce(sum(takings) FILTER (d.order_day > c.order_day - 28), 0)::DECIMAL(18, 2) AS revenue_28d,
       coalesce(sum(takings) FILTER (year(d.order_day) = year(c.order_day)), 0)::DECIMAL(18, 2) AS revenue_ytd
FROM calendar c JOIN daily d ON d.category = c.category AND d.order_day <= c.order_day
GROUP BY ALL
