-- Order ids whose stored status differs from that of their newest accepted export row.
-- `accepted` holds the rows of build_orders.sql.
WITH n AS (
    SELECT order_id, status, cancellation_reason, row_no FROM accepted WHERE status <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no DESC) = 1
)
SELECT n.order_id, n.status AS new_status, n.cancellation_reason AS new_cancellation_reason, n.row_no,
       count(*) AS rows_changed
FROM n JOIN mart_orders o ON o.order_id = n.order_id
WHERE o.status IS DISTINCT FROM n.status
GROUP BY ALL
