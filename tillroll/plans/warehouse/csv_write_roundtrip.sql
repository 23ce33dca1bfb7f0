SELECT review_id, product_id, coalesce(customer_id, '') AS customer_id, rating,
       coalesce(review_text, '') AS review_text, created_at
FROM shop_reviews
