-- Per payment method text over order-payment rows; COD when the name mentions it.
WITH r AS (
    SELECT p.payment_method, o.order_id, o.status,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay,
           CAST(p.discount_amount * 100 AS HUGEINT) AS disc
    FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
),
g AS (
    SELECT payment_method,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'Selesai') AS completed_orders,
           count(*) FILTER (WHERE status = 'Batal') AS cancelled_orders,
           count(*) AS n,
           sum(CASE WHEN status = 'Selesai' THEN coalesce(pay, 0) ELSE 0 END) AS rev,
           sum(pay) FILTER (WHERE status = 'Selesai') AS paid,
           count(pay) FILTER (WHERE status = 'Selesai') AS paid_n,
           sum(CASE WHEN status = 'Selesai' THEN coalesce(disc, 0) ELSE 0 END) AS disc
    FROM r GROUP BY payment_method
),
t AS (SELECT sum(n) AS all_rows FROM g)
SELECT payment_method,
       CASE WHEN lower(payment_method) LIKE '%cod%' THEN 'COD' ELSE 'Digital' END AS payment_category,
       total_orders, completed_orders, cancelled_orders,
       CAST(CAST((2 * cancelled_orders * 10000 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS cancellation_rate_pct,
       CAST(sign(rev) * ((2 * abs(rev) + 100) // 200) AS DECIMAL(25, 0)) AS total_revenue,
       CASE WHEN paid_n > 0 THEN CAST(sign(paid) * ((2 * abs(paid) + 100 * paid_n) // (200 * paid_n)) AS DECIMAL(25, 0)) END
           AS avg_order_value,
       CAST(sign(disc) * ((2 * abs(disc) + 100) // 200) AS DECIMAL(25, 0)) AS total_discounts,
       CAST(CAST((2 * n * 10000 + all_rows) // (2 * all_rows) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS order_share_pct
FROM g, t
ORDER BY rev DESC
