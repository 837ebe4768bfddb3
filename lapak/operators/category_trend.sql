-- Per category name and month (NULL month for rows without time); previous row of the category by month.
WITH r AS (
    SELECT pr.category_name, CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           o.order_id, o.status, CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_products pr
    JOIN mart_orders o ON pr.product_id = o.product_id
    JOIN mart_payments p ON o.order_id = p.order_id
),
g AS (
    SELECT category_name, order_month, count(DISTINCT order_id) AS monthly_orders,
           coalesce(sum(pay) FILTER (WHERE status = 'Selesai'), 0) AS rev
    FROM r GROUP BY category_name, order_month
),
w AS (
    SELECT *, lag(rev) OVER (PARTITION BY category_name ORDER BY order_month NULLS LAST) AS prev FROM g
)
SELECT category_name, order_month, strftime(order_month, '%Y-%m') AS year_month, monthly_orders,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS monthly_revenue,
       CAST(CAST(prev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS prev_month_revenue,
       CASE WHEN prev <> 0 THEN CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * abs(rev - prev) * 10000 + abs(prev)) // (2 * abs(prev)))
                                          AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS mom_growth_pct
FROM w
