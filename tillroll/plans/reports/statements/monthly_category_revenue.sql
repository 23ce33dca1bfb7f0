-- Completed-order revenue by month and category over the last six months.
WITH recent AS (
    SELECT order_id, date_format(to_date(order_date), 'yyyy-MM') AS month
    FROM orders
    WHERE status IN ('paid', 'shipped')
      AND order_date >= date_add(add_months(trunc(:as_of, 'month'), -6), day(:as_of) - 1)
)
SELECT month, category, CAST(sum(quantity * unit_price) AS DECIMAL(18, 2)) AS revenue
FROM order_items JOIN recent USING (order_id) JOIN products USING (product_id)
GROUP BY ALL
ORDER BY month DESC, revenue DESC, category NULLS LAST
