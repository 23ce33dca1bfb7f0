WITH earned AS (
    SELECT product_id, sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped')
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS overall
    FROM earned
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, sales_rank, so_far::DECIMAL(18, 2) AS cumulative_revenue,
       CASE WHEN 100 * (so_far - revenue) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
