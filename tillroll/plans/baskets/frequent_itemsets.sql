WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
), threes (order_id, ids) AS (
    SELECT order_id, list_append(ids, product_id) FROM twos JOIN baskets USING (order_id) WHERE product_id > ids[2]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
), fours (order_id, ids) AS (
    SELECT order_id, list_append(ids, product_id) FROM threes JOIN baskets USING (order_id) WHERE product_id > ids[3]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
)
SELECT ids AS product_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL
