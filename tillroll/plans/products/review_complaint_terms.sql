WITH words AS (
    SELECT DISTINCT review_id, category, rating, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS term
    FROM shop_reviews JOIN shop_products USING (product_id)
    WHERE rating BETWEEN 1 AND 5 AND category IS NOT NULL
), counted AS (
    SELECT category, term, count(*) AS review_count, count(*) FILTER (rating <= 2) AS low_count,
           ((20000 * low_count + review_count) // (2 * review_count) * 0.01)::DECIMAL(5, 2) AS low_pct
    FROM words
    GROUP BY category, term
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY low_pct DESC, low_count DESC, term))::INT AS term_rank,
       term, review_count, low_count, low_pct
FROM counted
WHERE low_count >= 5
QUALIFY term_rank <= 20
