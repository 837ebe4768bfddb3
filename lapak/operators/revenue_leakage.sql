-- Cancelled value by reason and value of orders with returns, per payment category.
WITH r AS (
    SELECT CASE WHEN p.payment_method ILIKE '%cod%' THEN 'COD' ELSE 'Digital' END AS payment_category,
           CASE WHEN o.status = 'Batal' THEN 'cancelled'
                WHEN o.status = 'Selesai' AND o.total_returned_qty > 0 THEN 'returned' END AS leak,
           CASE WHEN o.status = 'Batal' THEN o.cancellation_reason END AS reason,
           o.order_id, o.total_qty, o.total_returned_qty, CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
),
a AS (SELECT payment_category, sum(pay) AS cents FROM r GROUP BY payment_category)
SELECT r.payment_category, leak, reason, count(DISTINCT order_id) AS orders,
       CAST(sum(CASE WHEN leak = 'cancelled' THEN total_qty ELSE total_returned_qty END) AS BIGINT) AS items,
       CAST(coalesce(sum(pay), 0) AS DOUBLE) / 100 AS value,
       CASE WHEN any_value(a.cents) <> 0 THEN
           round(CAST(coalesce(sum(pay), 0) AS DECIMAL(28, 0)) * 100 / any_value(a.cents), 2) END AS value_pct
FROM r JOIN a ON a.payment_category = r.payment_category
WHERE leak IS NOT NULL
GROUP BY r.payment_category, leak, reason
