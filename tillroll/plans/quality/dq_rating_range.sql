SELECT DISTINCT review_id, rating FROM shop_reviews WHERE rating < 1 OR rating > 5
