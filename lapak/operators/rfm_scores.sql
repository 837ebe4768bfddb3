-- Quartile scores, 4 best, ties broken by customer id.
WITH as_of AS (
    SELECT CAST(max(order_timestamp) AS DATE) AS d FROM mart_orders WHERE status = 'Selesai'
),
r AS (
    SELECT o.customer_id, o.order_id, o.order_timestamp, CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai'
),
m AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(max(order_timestamp) AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency,
           sum(pay) AS cents
    FROM r GROUP BY customer_id
),
s AS (
    SELECT *,
           CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (ORDER BY cents NULLS LAST, customer_id) AS INTEGER) AS m_score
    FROM m
)
SELECT customer_id, recency_days, frequency,
       CAST(CAST(cents AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS monetary,
       r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_total_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score_label
FROM s
