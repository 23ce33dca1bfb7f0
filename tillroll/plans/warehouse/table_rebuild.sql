SELECT customer_id, name, email, signup_date, country, coalesce(is_premium = 'True', false) AS is_premium
FROM shop_customers
