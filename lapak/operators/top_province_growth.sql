-- Monthly figures of each top province; share among the top provinces of that month.
WITH r AS (
    SELECT c.province, o.order_id, o.customer_id,
           CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
pm AS (
    SELECT order_month, province, count(DISTINCT order_id) AS orders, sum(pay) AS rev, count(pay) AS paid_n,
           count(DISTINCT customer_id) AS customers
    FROM r GROUP BY order_month, province
),
top AS (
    SELECT province, rank() OVER (ORDER BY sum(rev) DESC NULLS LAST) AS rk FROM pm GROUP BY province
),
x AS (
    SELECT pm.*, top.rk,
           lag(rev) OVER (PARTITION BY pm.province ORDER BY order_month) AS prev,
           sum(rev) OVER (PARTITION BY order_month) AS month_total
    FROM pm JOIN top ON pm.province = top.province
    WHERE top.rk <= 10
)
SELECT order_month, province, CAST(rk AS INTEGER) AS province_rank,
       orders AS province_orders,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS province_revenue,
       CASE WHEN paid_n > 0 THEN CAST(sign(rev) * ((2 * abs(rev) + 100 * paid_n) // (200 * paid_n)) AS DECIMAL(25, 0)) END
           AS province_aov,
       customers AS province_customers,
       CAST(CAST(prev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS province_prev_revenue,
       CASE WHEN prev <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(rev - prev) * 10000 + abs(prev)) // (2 * abs(prev)))
                                          AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS province_mom_growth_pct,
       CASE WHEN month_total <> 0 THEN CAST(CAST(sign(rev) * sign(month_total) * ((2 * abs(rev) * 10000 + abs(month_total)) // (2 * abs(month_total)))
                                               AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS province_revenue_share_pct
FROM x
