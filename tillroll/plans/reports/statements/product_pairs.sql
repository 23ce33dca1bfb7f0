-- The :k product pairs most often bought in one completed order. To change the period or statuses, edit "chosen".
WITH chosen AS (
    SELECT order_id FROM orders WHERE status IN ('paid', 'shipped')
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items JOIN chosen USING (order_id) JOIN products USING (product_id)
), popularity AS (
    SELECT product_id, count(*) AS baskets FROM baskets GROUP BY product_id
), leading_baskets AS (
    -- A row lists at most 32 + :k products. Pairing within it spares a task from building the baskets twice over.
    SELECT collect_list(product_id) AS product_ids
    FROM baskets JOIN (SELECT product_id FROM popularity ORDER BY baskets DESC, product_id LIMIT 32 + :k) USING (product_id)
    GROUP BY order_id
), leading_pairs AS (
    SELECT count(*) AS together
    FROM (SELECT one, explode(product_ids) AS other FROM (SELECT *, explode(product_ids) AS one FROM leading_baskets))
    WHERE one < other
    GROUP BY one, other
    ORDER BY together DESC
    LIMIT :k
), bar AS (
    SELECT if(count(*) = :k, min(together), 1) AS bar FROM leading_pairs
), contenders AS (
    -- A product in fewer baskets than each of :k known pairs is in no winning pair, so large orders shrink without loss.
    SELECT order_id, product_id
    FROM baskets JOIN popularity USING (product_id)
    WHERE baskets >= greatest((SELECT bar FROM bar), 2)
    UNION
    -- Pairs seen once win by their ids alone, and an order's lowest :k pairs use only its lowest :k + 1 products.
    SELECT order_id, product_id
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_id) AS place
          FROM baskets WHERE (SELECT bar FROM bar) = 1)
    WHERE place <= :k + 1
), winners AS (
    SELECT one.product_id AS product1_id, other.product_id AS product2_id, count(*) AS together
    FROM contenders one JOIN contenders other ON one.order_id = other.order_id AND one.product_id < other.product_id
    GROUP BY ALL
    ORDER BY together DESC, product1_id, product2_id
    LIMIT :k
)
SELECT one.name AS product1_name, other.name AS product2_name, together AS times_bought_together
FROM winners
JOIN products one ON one.product_id = product1_id
JOIN products other ON other.product_id = product2_id
ORDER BY together DESC, product1_id, product2_id
