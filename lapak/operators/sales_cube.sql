-- Orders, revenue and customers for every mix of month, province, courier and payment class.
WITH r AS (
    SELECT CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month, c.province, s.courier_name AS courier,
           CASE WHEN lower(p.payment_method) LIKE '%cod%' THEN 'COD' ELSE 'Digital' END AS payment_category,
           o.order_id, o.customer_id, o.status, p.total_payment
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    LEFT JOIN mart_shipping_methods s ON o.shipping_id = s.shipping_id
)
SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(province) = 0 THEN 'province' END,
           CASE WHEN grouping(courier) = 0 THEN 'courier' END, CASE WHEN grouping(payment_category) = 0 THEN 'payment_category' END), ''), 'total') AS level,
       order_month, province, courier, payment_category,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (WHERE status = 'Selesai') AS completed_orders,
       count(*) FILTER (WHERE status = 'Batal') AS cancelled_orders,
       CAST(coalesce(sum(total_payment) FILTER (WHERE status = 'Selesai'), 0) AS DECIMAL(25, 2)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM r
GROUP BY CUBE (order_month, province, courier, payment_category)
