WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS start
    FROM shop_orders WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM active
), standing AS (
    SELECT start, list_contains(months, start) AS now, list_contains(months, start - INTERVAL 1 MONTH) AS just_before,
           list_min(months) = start AS is_new
    FROM calendar, (SELECT list(start) AS months FROM active GROUP BY customer_id)
)
SELECT strftime(start, '%Y-%m') AS month, count(*) FILTER (now) AS active_customers,
       count(*) FILTER (is_new) AS new_customers, count(*) FILTER (now AND just_before) AS retained_customers,
       count(*) FILTER (now AND NOT just_before AND NOT is_new) AS reactivated_customers,
       count(*) FILTER (just_before AND NOT now) AS lapsed_customers
FROM standing
GROUP BY ALL
