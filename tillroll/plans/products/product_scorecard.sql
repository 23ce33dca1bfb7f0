WITH lines AS (
    SELECT DISTINCT * FROM shop_order_items JOIN shop_orders USING (order_id)
), sold AS (
    SELECT product_id, sum(quantity) AS quantity, sum(quantity * unit_price) AS takings
    FROM lines WHERE status IN ('paid', 'shipped') AND quantity * unit_price IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT product_id, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (status = 'returned') AS back
    FROM lines GROUP BY ALL
), rated AS (
    SELECT product_id, count(*) AS votes, sum(rating) AS stars
    FROM (SELECT DISTINCT * FROM shop_reviews) WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT product_id, category, coalesce(quantity, 0)::BIGINT AS units, coalesce(takings, 0)::DECIMAL(18, 2) AS revenue,
       (revenue - units * cost)::DECIMAL(18, 2) AS gross_margin, coalesce(n, 0) AS total_orders,
       ((20000 * back + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS return_rate_pct, coalesce(votes, 0) AS review_count,
       ((200 * stars + votes) // (2 * votes) * 0.01)::DECIMAL(3, 2) AS avg_rating
FROM shop_products
LEFT JOIN sold USING (product_id) LEFT JOIN held USING (product_id) LEFT JOIN rated USING (product_id)
