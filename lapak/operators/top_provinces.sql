-- Provinces by all-time completed revenue; rank ten or better, ties kept.
WITH r AS (
    SELECT c.province, CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
g AS (
    SELECT province, sum(pay) AS rev FROM r GROUP BY province
),
ranked AS (
    SELECT province, rev, CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g
)
SELECT province, CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_revenue, revenue_rank
FROM ranked WHERE revenue_rank <= 10
