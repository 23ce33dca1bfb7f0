WITH reviews AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, review_id DESC) AS age
    FROM (SELECT DISTINCT * FROM shop_reviews)
    WHERE rating BETWEEN 1 AND 5 AND product_id IS NOT NULL
)
SELECT product_id, count(*) AS review_count,
       ((200 * sum(rating) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(3, 2) AS avg_rating,
       arg_min(review_id, age) AS latest_review_id, arg_min(rating, age) AS latest_rating
FROM reviews
GROUP BY ALL
