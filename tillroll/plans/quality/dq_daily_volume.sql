WITH dated AS (
    SELECT 'customers' AS table_name, signup_date::DATE AS day FROM shop_customers
    UNION ALL SELECT 'orders', order_date::DATE FROM shop_orders
    UNION ALL SELECT 'reviews', created_at::DATE FROM shop_reviews
), calendar AS (
    SELECT unnest(['customers', 'orders', 'reviews']) AS table_name, DATE '2025-11-15' - age::INT AS day
    FROM generate_series(1, 365 + 56) ages(age)
), counts AS (
    SELECT c.table_name, c.day, count(d.day) AS row_count
    FROM calendar c LEFT JOIN dated d ON d.table_name = c.table_name AND d.day = c.day
    GROUP BY ALL
), compared AS (
    SELECT c.table_name, c.day, c.row_count, median(earlier.row_count) AS usual_count
    FROM counts c JOIN counts earlier
      ON earlier.table_name = c.table_name AND c.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE c.day >= DATE '2025-11-15' - 365
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(row_count - usual_count) <= greatest(usual_count / 2, 4 * sqrt(usual_count + 1)) THEN 'usual'
               WHEN row_count < usual_count THEN 'low' ELSE 'high' END AS verdict
FROM compared
