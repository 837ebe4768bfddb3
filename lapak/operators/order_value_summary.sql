-- Mean, exact median and total of completed payments; completion rate of order rows.
WITH c AS (
    SELECT CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
    WHERE o.status = 'Selesai' AND p.total_payment IS NOT NULL
),
s AS (SELECT sum(pay) AS total, count(pay) AS n, median(pay) AS mid FROM c),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Selesai') AS done FROM mart_orders)
SELECT 'summary_stats' AS check_type, 'avg_order_value' AS table_name,
       CASE WHEN n > 0 THEN CAST(CAST(CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS VARCHAR) END
           AS metric_value,
       CAST(NULL AS VARCHAR) AS details FROM s
UNION ALL SELECT 'summary_stats', 'median_order_value',
       CAST(CAST(CAST(sign(mid) * floor(abs(mid) + 0.5) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS VARCHAR), NULL FROM s
UNION ALL SELECT 'summary_stats', 'total_revenue',
       CAST(CAST(CAST(total AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS VARCHAR), NULL FROM s
UNION ALL SELECT 'summary_stats', 'completion_rate',
       CAST(CAST(CAST((2 * done * 10000 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS VARCHAR) || '%', NULL FROM o
