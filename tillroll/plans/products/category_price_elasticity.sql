WITH centred AS (
    SELECT category, product_id,
           ln(unit_price) - avg(ln(unit_price)) OVER same_product AS x,
           ln(quantity) - avg(ln(quantity)) OVER same_product AS y,
           unit_price > min(unit_price) OVER same_product AS is_dearer
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND quantity > 0 AND unit_price > 0 AND category IS NOT NULL
    WINDOW same_product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(is_dearer) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
