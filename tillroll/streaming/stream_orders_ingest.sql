SELECT DISTINCT order_id, o.customer_id, order_date, status, total_amount, shipping_country,
       CASE WHEN o.customer_id IS NULL OR order_date IS NULL OR status IS NULL OR total_amount IS NULL
                 OR shipping_country IS NULL THEN 'missing_value'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'loaded' END AS outcome
FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
