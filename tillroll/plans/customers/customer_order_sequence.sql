SELECT order_id, customer_id, order_date, row_number() OVER so_far AS order_no,
       (order_date::DATE - (lag(order_date) OVER so_far)::DATE)::INT AS days_since_previous,
       coalesce(sum(total_amount) OVER so_far, 0)::DECIMAL(18, 2) AS running_spend
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
