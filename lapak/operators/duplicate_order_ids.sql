-- Order ids occurring in two or more rows.
SELECT 'duplicate_check' AS check_type, 'orders.order_id' AS table_name,
       CAST(count(*) AS VARCHAR) AS metric_value, 'Duplicate order_ids' AS details
FROM (SELECT order_id FROM mart_orders GROUP BY order_id HAVING count(*) > 1)
