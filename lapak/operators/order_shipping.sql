-- Order-payment-customer rows of every status, left-joined to shipping options, with status flags.
SELECT o.order_id, o.customer_id, o.status, o.order_timestamp, c.city, c.province, o.shipping_id,
       s.courier_name, s.service_type, p.total_payment, p.shipping_paid_by_buyer, p.estimated_shipping_discount,
       o.total_qty, o.total_weight_gr,
       CASE WHEN o.status = 'Batal' THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN o.status = 'Selesai' THEN 1 ELSE 0 END AS is_completed
FROM mart_orders o
JOIN mart_payments p ON o.order_id = p.order_id
JOIN mart_customers c ON o.customer_id = c.customer_id
LEFT JOIN mart_shipping_methods s ON o.shipping_id = s.shipping_id
