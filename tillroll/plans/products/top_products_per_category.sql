WITH monthly AS (
    SELECT date_trunc('month', order_date) AS start, category, product_id,
           coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS revenue
    FROM (SELECT DISTINCT * FROM shop_order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY start, category ORDER BY revenue DESC, product_id))::INT AS sales_rank
    FROM monthly
)
SELECT strftime(this.start, '%Y-%m') AS month, this.category, this.sales_rank, this.product_id, this.revenue,
       earlier.sales_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.product_id = this.product_id AND earlier.start + INTERVAL 1 MONTH = this.start
WHERE this.sales_rank <= 5
