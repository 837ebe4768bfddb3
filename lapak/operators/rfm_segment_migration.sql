-- RFM segments recomputed at every month end, compared with the month end before.
WITH r AS (
    SELECT o.customer_id, c.city, c.province, o.order_id, o.order_timestamp,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
d AS (SELECT DISTINCT last_day(CAST(order_timestamp AS DATE)) AS as_of FROM r),
m AS (
    SELECT d.as_of, customer_id, city, province,
           date_diff('day', CAST(max(order_timestamp) AS DATE), d.as_of) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(pay) AS cents
    FROM d JOIN r ON CAST(r.order_timestamp AS DATE) <= d.as_of
    GROUP BY d.as_of, customer_id, city, province
),
s AS (
    SELECT *,
           ntile(4) OVER (PARTITION BY as_of ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r,
           ntile(4) OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f,
           ntile(4) OVER (PARTITION BY as_of ORDER BY cents NULLS LAST, customer_id) AS m
    FROM m
),
g AS (
    SELECT as_of, customer_id, city, province, cents,
           CASE WHEN r = 4 AND f >= 3 AND m >= 3 THEN 'Champions'
                WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
                WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
                WHEN r = 4 AND f <= 2 THEN 'New Customers'
                WHEN r = 3 AND f <= 2 AND m <= 2 THEN 'Promising'
                WHEN r = 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
                WHEN r = 2 AND f >= 2 THEN 'Need Attention'
                WHEN r = 1 AND f >= 3 THEN 'Cannot Lose Them'
                WHEN r = 1 AND f = 1 AND m = 1 THEN 'Lost'
                ELSE 'Hibernating' END AS segment
    FROM s
),
v AS (
    SELECT *, lag(segment) OVER (PARTITION BY customer_id, city, province ORDER BY as_of) AS before FROM g
)
SELECT as_of, before AS from_segment, segment AS to_segment, count(*) AS customers,
       CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS monetary
FROM v
GROUP BY as_of, before, segment
