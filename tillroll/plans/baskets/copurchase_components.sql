WITH RECURSIVE baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS held
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE status IN ('paid', 'shipped')
    )
), links AS MATERIALIZED (
    SELECT a.product_id AS one, b.product_id AS other
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.held, b.held
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.held, b.held)
), reach (product_id, reached) AS (
    SELECT DISTINCT one, one FROM links
    UNION SELECT product_id, other FROM reach JOIN links ON one = reached
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
