WITH lines AS (
    SELECT DISTINCT order_item_id, order_id, strftime(order_date, '%Y-%m') AS month, category, shipping_country,
           quantity, unit_price
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
)
SELECT grouping(month, category, shipping_country)::INT AS rolled_up, month, category, shipping_country,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM lines
GROUP BY CUBE (month, category, shipping_country)
HAVING count(*) > 0
