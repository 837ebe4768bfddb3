-- Negative payments, negative quantities, completed order-payment pairs paid zero.
SELECT 'value_range' AS check_type, 'total_payment_negative' AS table_name,
       CAST(count(*) FILTER (WHERE total_payment < 0) AS VARCHAR) AS metric_value,
       'Payments with negative total_payment' AS details FROM mart_payments
UNION ALL SELECT 'value_range', 'total_qty_negative', CAST(count(*) FILTER (WHERE total_qty < 0) AS VARCHAR),
       'Orders with negative total_qty' FROM mart_orders
UNION ALL SELECT 'value_range', 'total_payment_zero_completed', CAST(count(*) AS VARCHAR), 'Completed orders with zero payment'
FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
WHERE o.status = 'Selesai' AND p.total_payment = 0
