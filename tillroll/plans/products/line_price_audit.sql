SELECT order_item_id, order_id, line.product_id, unit_price, price AS list_price, changed_at AS listed_at,
       (unit_price - price)::DECIMAL(18, 2) AS price_gap
FROM (SELECT DISTINCT * FROM shop_order_items) line
JOIN (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL) USING (order_id)
ASOF LEFT JOIN (
    SELECT product_id, changed_at, arg_max(price, price_change_id) AS price
    FROM shop_price_changes WHERE price IS NOT NULL GROUP BY ALL
) listed ON listed.product_id = line.product_id AND order_date >= changed_at
WHERE line.product_id IS NOT NULL AND unit_price IS NOT NULL AND unit_price IS DISTINCT FROM price
