WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
)
SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS approx_count
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING 1000 * count(*) >= (SELECT count(DISTINCT order_id) FROM baskets)
