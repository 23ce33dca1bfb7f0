-- For each of the :months, the :k product pairs most often bought in one order with one of the :statuses.
WITH baskets AS (
    SELECT DISTINCT month, order_id, product_id
    FROM {order_items} JOIN {orders} USING (order_id) JOIN {products} USING (product_id)
    WHERE array_contains(:months, month) AND array_contains(:statuses, status)
), popularity AS (
    SELECT month, product_id, count(*) AS baskets FROM baskets GROUP BY month, product_id
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY baskets DESC, product_id) AS place FROM popularity
), leading_baskets AS (
    SELECT month, order_id, product_id FROM baskets JOIN leaders USING (month, product_id) WHERE place <= 32 + :k
), leading_pairs AS (
    SELECT month, count(*) AS together, row_number() OVER (PARTITION BY month ORDER BY count(*) DESC) AS place
    FROM leading_baskets one JOIN leading_baskets other USING (month, order_id)
    WHERE one.product_id < other.product_id
    GROUP BY month, one.product_id, other.product_id
), bars AS (
    SELECT month, together AS bar FROM leading_pairs WHERE place = :k AND together > 1
), contenders AS (
    -- A product in fewer baskets than each of :k known pairs is in no winning pair, so large orders shrink without loss.
    SELECT month, order_id, product_id
    FROM baskets JOIN popularity USING (month, product_id) LEFT JOIN bars USING (month)
    WHERE baskets >= coalesce(bar, 2)
    UNION
    -- Pairs seen once win by their ids alone, and an order's lowest :k pairs use only its lowest :k + 1 products.
    SELECT month, order_id, product_id
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY product_id) AS place
          FROM baskets ANTI JOIN bars USING (month))
    WHERE place <= :k + 1
), pairs AS (
    SELECT month, one.product_id AS product1_id, other.product_id AS product2_id, count(*) AS times_bought_together
    FROM contenders one JOIN contenders other USING (month, order_id)
    WHERE one.product_id < other.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY times_bought_together DESC, product1_id, product2_id) AS rank
    FROM pairs
)
SELECT * FROM ranked WHERE rank <= :k
