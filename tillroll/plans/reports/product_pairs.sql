WITH baskets AS (
    SELECT DISTINCT order_id, product_id, name
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
)
SELECT a.name AS product1_name, b.name AS product2_name, count(*) AS times_bought_together
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.name, b.name
ORDER BY count(*) DESC, a.product_id, b.product_id
LIMIT 10
