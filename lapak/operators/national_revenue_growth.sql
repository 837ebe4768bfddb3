-- Growth against the previous month with sales, running total and three-row moving mean.
WITH r AS (
    SELECT CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
m AS (SELECT order_month, sum(pay) AS rev FROM r GROUP BY order_month),
w AS (
    SELECT order_month, rev,
           lag(rev) OVER (ORDER BY order_month) AS prev,
           sum(rev) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(rev) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(rev) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
    FROM m
)
SELECT order_month,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS national_revenue,
       CAST(CAST(prev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS prev_month_revenue,
       CASE WHEN prev <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(rev - prev) * 10000 + abs(prev)) // (2 * abs(prev)))
                                          AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS mom_growth_pct,
       CAST(CAST(running AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS running_total_revenue,
       CAST(sign(s3) * ((2 * abs(s3) + 100 * n3) // (200 * n3)) AS DECIMAL(25, 0)) AS rolling_3m_avg_revenue
FROM w
