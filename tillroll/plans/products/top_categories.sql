SELECT category, count(*) AS product_count FROM shop_products
GROUP BY ALL
ORDER BY product_count DESC, category NULLS LAST
LIMIT 3
