SELECT product_id, 'cost_above_price' AS rule FROM shop_products WHERE cost > price
UNION SELECT product_id, 'sold_before_created'
FROM shop_products JOIN shop_order_items USING (product_id) JOIN shop_orders USING (order_id)
WHERE status IN ('paid', 'shipped') AND order_date < created_at
UNION SELECT product_id, 'unlisted_price' FROM shop_products p
WHERE price <> (SELECT price FROM shop_price_changes WHERE product_id = p.product_id AND price IS NOT NULL
                ORDER BY changed_at DESC, price_change_id DESC LIMIT 1)
