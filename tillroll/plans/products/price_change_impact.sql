WITH prices AS (
    SELECT * FROM shop_price_changes WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY price_change_id DESC) = 1
), changes AS (
    SELECT price_change_id, product_id, changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY changed_at) AS old_price, price AS new_price
    FROM prices QUALIFY old_price != new_price
), sold AS (
    SELECT DISTINCT order_item_id, product_id, order_date, quantity, quantity * unit_price AS revenue
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status IN ('paid', 'shipped') AND quantity * unit_price IS NOT NULL
)
SELECT changes.*,
       coalesce(sum(quantity) FILTER (order_date < changed_at), 0) AS units_before,
       coalesce(sum(quantity) FILTER (order_date >= changed_at), 0) AS units_after,
       coalesce(sum(revenue) FILTER (order_date < changed_at), 0) AS revenue_before,
       coalesce(sum(revenue) FILTER (order_date >= changed_at), 0) AS revenue_after
FROM changes
LEFT JOIN sold ON sold.product_id = changes.product_id
    AND order_date >= changed_at - INTERVAL 28 DAY AND order_date < changed_at + INTERVAL 28 DAY
GROUP BY ALL
