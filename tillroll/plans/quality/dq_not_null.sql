SELECT tab || '.' || col AS column_name, violations
FROM (
    SELECT 'customers' AS tab, count(*) - count(COLUMNS(*)) FROM shop_customers
    UNION ALL BY NAME SELECT 'products' AS tab, count(*) - count(COLUMNS(*)) FROM shop_products
    UNION ALL BY NAME SELECT 'orders' AS tab, count(*) - count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS tab, count(*) - count(COLUMNS(*)) FROM shop_order_items
    UNION ALL BY NAME SELECT 'reviews' AS tab, count(*) - count(COLUMNS(*)) FROM shop_reviews
) UNPIVOT (violations FOR col IN (COLUMNS(* EXCLUDE (tab))))
