SELECT product_id, name, category, count(*) AS review_count,
       ((200 * sum(rating) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(3, 2) AS avg_rating
FROM (SELECT DISTINCT * FROM shop_reviews)
JOIN shop_products USING (product_id)
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT 10
