-- The payments at positions ceil(q * n) of each month's ascending list.
WITH r AS (
    SELECT strftime(o.order_timestamp, '%Y-%m') AS year_month, p.total_payment,
           row_number() OVER (PARTITION BY strftime(o.order_timestamp, '%Y-%m') ORDER BY p.total_payment) AS i,
           count(*) OVER (PARTITION BY strftime(o.order_timestamp, '%Y-%m')) AS n
    FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
    WHERE o.status = 'Selesai' AND o.order_timestamp IS NOT NULL AND p.total_payment IS NOT NULL
)
SELECT year_month, any_value(n) AS completed_rows,
       max(CASE WHEN i = (n + 3) // 4 THEN total_payment END) AS p25,
       max(CASE WHEN i = (n + 1) // 2 THEN total_payment END) AS p50,
       max(CASE WHEN i = (3 * n + 3) // 4 THEN total_payment END) AS p75,
       max(CASE WHEN i = (9 * n + 9) // 10 THEN total_payment END) AS p90
FROM r
GROUP BY year_month
