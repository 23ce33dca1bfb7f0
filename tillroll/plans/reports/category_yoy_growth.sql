WITH cents AS (
    SELECT category,
           (100 * sum(quantity * unit_price) FILTER (year(order_date) = 2025))::HUGEINT AS this_year,
           (100 * sum(quantity * unit_price) FILTER (year(order_date) = 2024))::HUGEINT AS last_year
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
    GROUP BY ALL
)
SELECT category,
       (this_year * 0.01)::DECIMAL(18, 2) AS current_year_revenue,
       (last_year * 0.01)::DECIMAL(18, 2) AS previous_year_revenue,
       (sign(this_year - last_year) * ((20000 * abs(this_year - last_year) + last_year) // (2 * last_year))
           * 0.01)::DECIMAL(18, 2) AS yoy_growth_pct
FROM cents
WHERE last_year > 0
ORDER BY yoy_growth_pct DESC NULLS LAST, category NULLS LAST
LIMIT 10
