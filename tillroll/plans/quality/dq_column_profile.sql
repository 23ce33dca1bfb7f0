-- The outer joins give an empty table one row of nulls, so that its columns are still listed.
WITH customers AS (SELECT COLUMNS(* EXCLUDE (one))::TEXT FROM shop_customers RIGHT JOIN (SELECT 1 AS one) ON true),
products AS (SELECT COLUMNS(* EXCLUDE (one))::TEXT FROM shop_products RIGHT JOIN (SELECT 1 AS one) ON true),
orders AS (SELECT COLUMNS(* EXCLUDE (one))::TEXT FROM shop_orders RIGHT JOIN (SELECT 1 AS one) ON true),
order_items AS (SELECT COLUMNS(* EXCLUDE (one))::TEXT FROM shop_order_items RIGHT JOIN (SELECT 1 AS one) ON true),
reviews AS (SELECT COLUMNS(* EXCLUDE (one))::TEXT FROM shop_reviews RIGHT JOIN (SELECT 1 AS one) ON true),
cells AS (
    SELECT 'customers.' || col AS column_name, col, cell
    FROM customers UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(*)))
    UNION ALL SELECT 'products.' || col, col, cell
    FROM products UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(*)))
    UNION ALL SELECT 'orders.' || col, col, cell
    FROM orders UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items.' || col, col, cell
    FROM order_items UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(*)))
    UNION ALL SELECT 'reviews.' || col, col, cell
    FROM reviews UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, cell, count(cell) AS n,
           col IN ('customer_id', 'name', 'email', 'country', 'is_premium', 'sku', 'category', 'status',
                   'shipping_country', 'review_text') AS is_text
    FROM cells
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS filled_count, count(cell) AS distinct_count, max(n) AS top_count,
       if(is_text, coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM counted
GROUP BY column_name, is_text
