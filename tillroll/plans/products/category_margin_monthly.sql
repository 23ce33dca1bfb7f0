WITH lines AS (
    SELECT DISTINCT order_item_id, product_id, category, order_date, quantity, unit_price
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL AND quantity * unit_price IS NOT NULL
), costs AS (
    SELECT product_id, changed_at, arg_max(cost, price_change_id) AS cost
    FROM shop_price_changes WHERE cost IS NOT NULL GROUP BY ALL
), cents AS (
    SELECT strftime(order_date, '%Y-%m') AS month, category,
           coalesce(100 * sum(quantity * unit_price) FILTER (cost IS NOT NULL), 0)::HUGEINT AS earned,
           coalesce(100 * sum(quantity * cost), 0)::HUGEINT AS spent,
           count(*) FILTER (cost IS NULL) AS uncosted_lines
    FROM lines ASOF LEFT JOIN costs ON costs.product_id = lines.product_id AND order_date >= changed_at
    GROUP BY ALL
)
SELECT month, category, (earned * 0.01)::DECIMAL(18, 2) AS revenue, (spent * 0.01)::DECIMAL(18, 2) AS cost_of_goods,
       CASE WHEN earned > 0
            THEN sign(earned - spent) * ((20000 * abs(earned - spent) + earned) // (2 * earned)) * 0.01
       END::DECIMAL(18, 2) AS margin_pct,
       uncosted_lines
FROM cents
