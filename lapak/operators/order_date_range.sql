-- Earliest and latest order time, as text.
SELECT 'date_range' AS check_type, 'min_order_date' AS table_name,
       strftime(min(order_timestamp), '%Y-%m-%d %H:%M:%S') AS metric_value, CAST(NULL AS VARCHAR) AS details FROM mart_orders
UNION ALL SELECT 'date_range', 'max_order_date', strftime(max(order_timestamp), '%Y-%m-%d %H:%M:%S'), NULL FROM mart_orders
