-- Per payment method text (exact COD match), over order-payment-customer rows.
WITH r AS (
    SELECT p.payment_method, o.order_id, o.status,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay,
           CAST(p.discount_amount * 100 AS HUGEINT) AS disc,
           CASE WHEN p.discount_amount > 0 THEN 1 ELSE 0 END AS has_discount
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
),
g AS (
    SELECT payment_method,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'Selesai') AS completed_orders,
           count(*) FILTER (WHERE status = 'Batal') AS cancelled_orders,
           coalesce(sum(pay) FILTER (WHERE status = 'Selesai'), 0) AS rev,
           sum(pay) FILTER (WHERE status = 'Selesai') AS paid,
           count(pay) FILTER (WHERE status = 'Selesai') AS paid_n,
           coalesce(sum(disc) FILTER (WHERE status = 'Selesai'), 0) AS discs,
           sum(has_discount) AS discounted
    FROM r GROUP BY payment_method
)
SELECT payment_method,
       CASE WHEN payment_method = 'COD' THEN 'COD' ELSE 'Non-COD (Digital)' END AS payment_category,
       CASE WHEN payment_method = 'COD' THEN 'COD'
            WHEN lower(payment_method) LIKE '%shopeepay%' THEN 'ShopeePay (E-Wallet)'
            WHEN lower(payment_method) LIKE '%online%' OR lower(payment_method) LIKE '%transfer%'
                 OR lower(payment_method) LIKE '%bank%' THEN 'Online Payment / Bank Transfer'
            ELSE 'Other Digital' END AS payment_category_detail,
       total_orders, completed_orders, cancelled_orders,
       CAST(CAST((2 * cancelled_orders * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2))
           AS cancellation_rate_pct,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_revenue,
       CASE WHEN paid_n > 0 THEN CAST(sign(paid) * ((2 * abs(paid) + 100 * paid_n) // (200 * paid_n)) AS DECIMAL(25, 0)) END
           AS avg_order_value,
       CAST(CAST(discs AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_discount,
       CAST(CAST((2 * discounted * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2))
           AS discount_utilization_pct,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g
