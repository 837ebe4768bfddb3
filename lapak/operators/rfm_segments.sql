-- Segment and priority from the scores, first matching rule wins.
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
           date_diff('day', CAST(max(order_timestamp) AS DATE), (SELECT d FROM as_of)) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(pay) AS cents
    FROM r GROUP BY customer_id
),
s AS (
    SELECT customer_id,
           CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f,
           CAST(ntile(4) OVER (ORDER BY cents NULLS LAST, customer_id) AS INTEGER) AS m
    FROM m
)
SELECT customer_id, r AS r_score, f AS f_score, m AS m_score,
       CASE WHEN r = 4 AND f >= 3 AND m >= 3 THEN 'Champions'
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
            WHEN r = 4 AND f <= 2 THEN 'New Customers'
            WHEN r = 3 AND f <= 2 AND m <= 2 THEN 'Promising'
            WHEN r = 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
            WHEN r = 2 AND f >= 2 THEN 'Need Attention'
            WHEN r = 1 AND f >= 3 THEN 'Cannot Lose Them'
            WHEN r = 1 AND f = 1 AND m = 1 THEN 'Lost'
            ELSE 'Hibernating' END AS segment,
       CAST(CASE WHEN r = 4 AND f >= 3 AND m >= 3 THEN 1
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 2
            WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 3
            WHEN r = 4 AND f <= 2 THEN 4
            WHEN r = 3 AND f <= 2 AND m <= 2 THEN 5
            WHEN r = 2 AND f >= 3 AND m >= 3 THEN 7
            WHEN r = 2 AND f >= 2 THEN 6
            WHEN r = 1 AND f >= 3 THEN 8
            WHEN r = 1 AND f = 1 AND m = 1 THEN 10
            ELSE 9 END AS INTEGER) AS segment_priority
FROM s
