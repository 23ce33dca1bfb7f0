WITH sold AS (
    SELECT product_id, category, order_date >= '2024-11-15' AS recent, quantity, quantity * unit_price AS revenue
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND order_date >= '2023-11-15' AND order_date < '2025-11-15'
      AND quantity > 0 AND unit_price IS NOT NULL
), per_product AS (
    SELECT category,
           sum(revenue) FILTER (NOT recent) AS r0, sum(quantity) FILTER (NOT recent) AS q0,
           sum(revenue) FILTER (recent) AS r1, sum(quantity) FILTER (recent) AS q1
    FROM sold
    GROUP BY product_id, category
), effects AS (
    SELECT *, (sign(q1 - q0) * ((2 * (100 * r0)::HUGEINT * abs(q1 - q0) + sign(r0) * q0) // (2 * q0)))::BIGINT * 0.01 AS volume
    FROM per_product
)
SELECT category,
       coalesce(sum(r0), 0)::DECIMAL(18, 2) AS previous_revenue,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(18, 2) AS new_products,
       coalesce(sum(-r0) FILTER (r1 IS NULL), 0)::DECIMAL(18, 2) AS lost_products,
       coalesce(sum(volume), 0)::DECIMAL(18, 2) AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(18, 2) AS price_effect,
       coalesce(sum(r1), 0)::DECIMAL(18, 2) AS current_revenue
FROM effects
GROUP BY category
