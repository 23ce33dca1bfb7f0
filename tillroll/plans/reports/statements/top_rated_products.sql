-- The ten best-rated products among those with at least ten valid reviews.
WITH ratings AS (
    SELECT product_id, count(*) AS review_count,
           CAST((1000 * sum(rating)) div count(*) * 0.001 AS DECIMAL(3, 2)) AS avg_rating
    FROM reviews
    WHERE rating BETWEEN 1 AND 5
    GROUP BY product_id
)
SELECT product_id, name, category, review_count, avg_rating
FROM ratings JOIN products USING (product_id)
WHERE review_count >= 10
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT 10
