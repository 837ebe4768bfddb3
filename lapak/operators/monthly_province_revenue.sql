-- Completed order-payment-customer rows with an order time, per month and province.
WITH r AS (
    SELECT c.province, o.order_id, o.customer_id, o.total_qty,
           CAST(date_trunc('month', o.order_timestamp) AS DATE) AS order_month,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
)
SELECT order_month,
       strftime(order_month, '%Y-%m') AS year_month,
       CAST(year(order_month) AS INTEGER) AS order_year,
       CAST(month(order_month) AS INTEGER) AS order_month_num,
       province,
       count(DISTINCT order_id) AS total_orders,
       CAST(CAST(sum(pay) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_revenue,
       CAST(sum(pay) AS DOUBLE) / count(pay) / 100 AS avg_order_value,
       CAST(sum(total_qty) AS BIGINT) AS total_items_sold,
       count(DISTINCT customer_id) AS unique_customers
FROM r
GROUP BY order_month, province
