-- Per buyer province over customer-order-payment rows of any status.
WITH r AS (
    SELECT c.province, o.order_id, o.customer_id, o.status,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_customers c
    JOIN mart_orders o ON c.customer_id = o.customer_id
    JOIN mart_payments p ON o.order_id = p.order_id
),
g AS (
    SELECT province,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'Selesai') AS completed_orders,
           count(*) FILTER (WHERE status = 'Batal') AS cancelled_orders,
           sum(CASE WHEN status = 'Selesai' THEN coalesce(pay, 0) ELSE 0 END) AS rev,
           sum(pay) FILTER (WHERE status = 'Selesai') AS paid,
           count(pay) FILTER (WHERE status = 'Selesai') AS paid_n,
           count(DISTINCT customer_id) AS unique_customers
    FROM r GROUP BY province
),
t AS (SELECT sum(rev) AS total FROM g)
SELECT province, total_orders, completed_orders, cancelled_orders,
       CAST(sign(rev) * ((2 * abs(rev) + 100) // 200) AS DECIMAL(25, 0)) AS total_revenue,
       CASE WHEN paid_n > 0 THEN CAST(sign(paid) * ((2 * abs(paid) + 100 * paid_n) // (200 * paid_n)) AS DECIMAL(25, 0)) END
           AS avg_order_value,
       unique_customers,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(rev) * sign(total) * ((2 * abs(rev) * 10000 + abs(total)) // (2 * abs(total)))
                                           AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS revenue_share_pct
FROM g, t
ORDER BY rev DESC
