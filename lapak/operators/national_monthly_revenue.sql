-- National months summed from province months; order value as the plain mean of province means.
WITH r AS (
    SELECT c.province, o.order_id, o.customer_id, o.total_qty,
           CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
pm AS (
    SELECT order_month, province, count(DISTINCT order_id) AS orders, sum(pay) AS rev,
           CAST(sum(pay) AS DOUBLE) / count(pay) / 100 AS aov,
           sum(total_qty) AS items, count(DISTINCT customer_id) AS customers
    FROM r GROUP BY order_month, province
)
SELECT order_month,
       strftime(order_month, '%Y-%m') AS year_month,
       CAST(year(order_month) AS INTEGER) AS order_year,
       CAST(month(order_month) AS INTEGER) AS order_month_num,
       CAST(sum(orders) AS BIGINT) AS national_orders,
       CAST(CAST(sum(rev) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS national_revenue,
       avg(aov) AS national_aov,
       CAST(sum(items) AS BIGINT) AS national_items,
       CAST(sum(customers) AS BIGINT) AS national_customers
FROM pm GROUP BY order_month
