WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS held
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE status IN ('paid', 'shipped')
    )
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.held, a.held * b.held AS by_chance, count(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_product_id))::INT AS rule_rank,
       other_product_id, together, together / held AS confidence, together * overall / by_chance AS lift
FROM pairs, (SELECT count(DISTINCT order_id) AS overall FROM baskets)
WHERE together >= 3 AND together * overall > by_chance
QUALIFY rule_rank <= 5
