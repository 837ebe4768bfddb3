-- Per customer with completed order-payment-customer rows, measured against the latest completed order date.
WITH as_of AS (
    SELECT CAST(max(order_timestamp) AS DATE) AS d FROM mart_orders WHERE status = 'Selesai'
),
r AS (
    SELECT o.customer_id, c.city, c.province, o.order_id, o.total_qty, o.order_timestamp,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai'
)
SELECT customer_id, city, province,
       CAST(date_diff('day', CAST(max(order_timestamp) AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency,
       CAST(CAST(sum(pay) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS monetary,
       CAST(min(order_timestamp) AS DATE) AS first_order_date,
       CAST(max(order_timestamp) AS DATE) AS last_order_date,
       CAST(sum(pay) AS DOUBLE) / count(pay) / 100 AS avg_order_value,
       CAST(sum(total_qty) AS BIGINT) AS total_items_purchased,
       count(DISTINCT date_trunc('month', order_timestamp)) AS active_months
FROM r
GROUP BY customer_id, city, province
