-- Categories by the growth of this calendar year's revenue over last year's.
WITH two_years AS (
    SELECT order_id, year(order_date) = year(:as_of) AS is_current
    FROM orders
    WHERE status IN ('paid', 'shipped')
      AND order_date >= make_date(year(:as_of) - 1, 1, 1) AND order_date < make_date(year(:as_of) + 1, 1, 1)
), earned AS (
    SELECT category,
           CAST(sum(quantity * unit_price) FILTER (WHERE is_current) AS DECIMAL(18, 2)) AS now,
           CAST(sum(quantity * unit_price) FILTER (WHERE NOT is_current) AS DECIMAL(18, 2)) AS before
    FROM order_items JOIN two_years USING (order_id) JOIN products USING (product_id)
    GROUP BY category
)
SELECT category, now AS current_year_revenue, before AS previous_year_revenue,
       CAST((100000 * (now - before)) div before * 0.001 AS DECIMAL(18, 2)) AS yoy_growth_pct
FROM earned
WHERE before > 0
ORDER BY yoy_growth_pct DESC, category NULLS LAST
LIMIT 10
