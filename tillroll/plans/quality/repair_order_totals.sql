WITH valued AS (
    SELECT o.*, coalesce(sum(quantity * unit_price), 0) AS worth
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) USING (order_id)
    GROUP BY ALL
), checked AS (
    SELECT *, coalesce(abs(total_amount - worth) > 0.01, false) AS was_fixed FROM valued
)
SELECT order_id, customer_id, order_date, status,
       if(was_fixed, worth, total_amount)::DECIMAL(18, 2) AS total_amount, shipping_country, was_fixed
FROM checked
