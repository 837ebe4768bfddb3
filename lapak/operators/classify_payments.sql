-- Order-payment-customer rows with month, exact-match COD class, detailed class and flags.
SELECT o.order_id, o.customer_id, o.status,
       CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
       strftime(o.order_timestamp, '%Y-%m') AS year_month,
       c.province, p.payment_method, p.total_payment, p.discount_amount,
       CASE WHEN p.payment_method = 'COD' THEN 'COD' ELSE 'Non-COD (Digital)' END AS payment_category,
       CASE WHEN p.payment_method = 'COD' THEN 'COD'
            WHEN lower(p.payment_method) LIKE '%shopeepay%' THEN 'ShopeePay (E-Wallet)'
            WHEN lower(p.payment_method) LIKE '%online%' OR lower(p.payment_method) LIKE '%transfer%'
                 OR lower(p.payment_method) LIKE '%bank%' THEN 'Online Payment / Bank Transfer'
            ELSE 'Other Digital' END AS payment_category_detail,
       CASE WHEN o.status = 'Selesai' THEN 1 ELSE 0 END AS is_completed,
       CASE WHEN o.status = 'Batal' THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN p.discount_amount > 0 THEN 1 ELSE 0 END AS has_discount,
       CASE WHEN p.total_payment >= 500000 THEN 1 ELSE 0 END AS is_high_value
FROM mart_orders o
JOIN mart_payments p ON o.order_id = p.order_id
JOIN mart_customers c ON o.customer_id = c.customer_id
