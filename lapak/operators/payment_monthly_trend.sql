-- Per month and detailed payment class (exact COD match); previous row of the same class by month.
WITH r AS (
    SELECT CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           CASE WHEN p.payment_method = 'COD' THEN 'COD' ELSE 'Non-COD (Digital)' END AS payment_category,
           CASE WHEN p.payment_method = 'COD' THEN 'COD'
                WHEN lower(p.payment_method) LIKE '%shopeepay%' THEN 'ShopeePay (E-Wallet)'
                WHEN lower(p.payment_method) LIKE '%online%' OR lower(p.payment_method) LIKE '%transfer%'
                     OR lower(p.payment_method) LIKE '%bank%' THEN 'Online Payment / Bank Transfer'
                ELSE 'Other Digital' END AS payment_category_detail,
           o.order_id, o.status,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay,
           CASE WHEN p.discount_amount > 0 THEN 1 ELSE 0 END AS has_discount
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
),
g AS (
    SELECT order_month, payment_category, payment_category_detail,
           count(DISTINCT order_id) AS monthly_orders,
           count(*) FILTER (WHERE status = 'Selesai') AS monthly_completed,
           count(*) FILTER (WHERE status = 'Batal') AS monthly_cancelled,
           coalesce(sum(pay) FILTER (WHERE status = 'Selesai'), 0) AS rev,
           sum(pay) FILTER (WHERE status = 'Selesai') AS paid,
           count(pay) FILTER (WHERE status = 'Selesai') AS paid_n,
           CAST(sum(has_discount) AS BIGINT) AS monthly_discounted_orders
    FROM r GROUP BY order_month, payment_category, payment_category_detail
),
w AS (
    SELECT *, lag(rev) OVER (PARTITION BY payment_category_detail ORDER BY order_month NULLS LAST) AS prev,
           sum(rev) OVER (PARTITION BY order_month) AS month_total
    FROM g
)
SELECT order_month, strftime(order_month, '%Y-%m') AS year_month, payment_category, payment_category_detail,
       monthly_orders, monthly_completed, monthly_cancelled,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS monthly_revenue,
       CASE WHEN paid_n > 0 THEN CAST(sign(paid) * ((2 * abs(paid) + 100 * paid_n) // (200 * paid_n)) AS DECIMAL(25, 0)) END
           AS monthly_aov,
       monthly_discounted_orders,
       CAST(CAST(prev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS prev_month_revenue,
       CASE WHEN prev <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(rev - prev) * 10000 + abs(prev)) // (2 * abs(prev)))
                                          AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS mom_growth_pct,
       CASE WHEN month_total <> 0 THEN CAST(CAST(sign(rev) * sign(month_total) * ((2 * abs(rev) * 10000 + abs(month_total)) // (2 * abs(month_total)))
                                               AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS monthly_revenue_share_pct
FROM w
