-- Customers by month of first completed order, and who of them buys in each later month.
WITH r AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.order_timestamp) AS DATE) AS m,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL
),
f AS (SELECT customer_id, min(m) AS cohort FROM r GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT f.cohort AS cohort_month, r.m AS order_month,
       CAST(date_diff('month', f.cohort, r.m) AS INTEGER) AS months_since_first,
       any_value(s.n) AS cohort_customers,
       count(DISTINCT r.customer_id) AS active_customers,
       CAST((count(DISTINCT r.customer_id) * 20000 + any_value(s.n)) // (2 * any_value(s.n)) AS DOUBLE) / 100 AS retention_pct,
       CAST(coalesce(sum(r.pay), 0) AS DOUBLE) / 100 AS revenue
FROM r JOIN f USING (customer_id) JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, r.m
