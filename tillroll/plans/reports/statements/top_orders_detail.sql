-- The ten largest completed orders with their customer and products. Names are listed for those ten only.
WITH named_lines AS (
    SELECT order_id, order_item_id, product_id, name FROM order_items JOIN products USING (product_id)
), winners AS (
    SELECT order_id, name AS customer_name, email AS customer_email, country AS customer_country,
           order_date, status, total_amount AS order_total
    FROM orders
    LEFT SEMI JOIN (SELECT DISTINCT order_id FROM named_lines) USING (order_id)
    JOIN customers USING (customer_id)
    WHERE status IN ('paid', 'shipped')
    ORDER BY order_total DESC, order_id
    LIMIT 10
)
SELECT order_id, customer_name, customer_email, customer_country,
       listagg(name, ', ') WITHIN GROUP (ORDER BY order_item_id) AS product_names,
       count(DISTINCT product_id) AS product_count, order_date, status, order_total
FROM winners JOIN named_lines USING (order_id)
GROUP BY ALL
ORDER BY order_total DESC, order_id
