WITH orders AS (
    SELECT DISTINCT *, strftime(order_date, '%Y-%m') AS month FROM shop_orders
    WHERE status IN ('paid', 'shipped') AND order_date < '2025-11-01'
), lines AS (
    SELECT DISTINCT month, order_item_id, order_id, product_id, category, quantity * unit_price AS revenue
    FROM shop_order_items JOIN orders USING (order_id) JOIN shop_products USING (product_id)
), totals AS (
    SELECT month, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue FROM orders GROUP BY month
), customers AS (
    SELECT month, customer_id AS top_customer_id FROM orders JOIN shop_customers USING (customer_id)
    GROUP BY month, customer_id
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY coalesce(sum(total_amount), 0) DESC, customer_id) = 1
), categories AS (
    SELECT month, category AS top_category FROM lines WHERE category IS NOT NULL GROUP BY month, category
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY coalesce(sum(revenue), 0) DESC, category) = 1
), pairs AS (
    SELECT month, a.product_id AS product1_id, b.product_id AS product2_id, count(DISTINCT order_id) AS times_bought_together
    FROM lines a JOIN lines b USING (month, order_id) WHERE a.product_id < b.product_id
    GROUP BY month, a.product_id, b.product_id
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY times_bought_together DESC, product1_id, product2_id) = 1
)
SELECT * FROM totals LEFT JOIN customers USING (month) LEFT JOIN categories USING (month) LEFT JOIN pairs USING (month)
