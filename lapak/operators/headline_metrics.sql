-- Headline figures: top-three provinces' revenue share, sleeping and loyal customer shares, COD shares.
WITH prov AS (
    SELECT c.province, coalesce(sum(CAST(p.total_payment * 100 AS HUGEINT)) FILTER (WHERE o.status = 'Selesai'), 0) AS rev
    FROM mart_customers c
    JOIN mart_orders o ON c.customer_id = o.customer_id
    JOIN mart_payments p ON o.order_id = p.order_id
    GROUP BY c.province
),
prov_ranked AS (SELECT rev, rank() OVER (ORDER BY rev DESC) AS rk FROM prov),
prov_share AS (
    SELECT coalesce(sum(rev) FILTER (WHERE rk <= 3), 0) AS top, sum(rev) AS total FROM prov_ranked
),
as_of AS (SELECT CAST(max(order_timestamp) AS DATE) AS d FROM mart_orders WHERE status = 'Selesai'),
cr AS (
    SELECT o.customer_id, o.order_id, o.order_timestamp, CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_orders o
    JOIN mart_payments p ON o.order_id = p.order_id
    JOIN mart_customers c ON o.customer_id = c.customer_id
    WHERE o.status = 'Selesai'
),
cm AS (
    SELECT customer_id, date_diff('day', CAST(max(order_timestamp) AS DATE), (SELECT d FROM as_of)) AS recency_days,
           count(DISTINCT order_id) AS frequency, sum(pay) AS cents
    FROM cr GROUP BY customer_id
),
cs AS (
    SELECT ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r,
           ntile(4) OVER (ORDER BY frequency, customer_id) AS f,
           ntile(4) OVER (ORDER BY cents NULLS LAST, customer_id) AS m
    FROM cm
),
seg AS (
    SELECT CASE WHEN r = 4 AND f >= 3 AND m >= 3 THEN 'Champions'
                WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
                WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 'Potential Loyalists'
                WHEN r = 4 AND f <= 2 THEN 'New Customers'
                WHEN r = 3 AND f <= 2 AND m <= 2 THEN 'Promising'
                WHEN r = 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
                WHEN r = 2 AND f >= 2 THEN 'Need Attention'
                WHEN r = 1 AND f >= 3 THEN 'Cannot Lose Them'
                WHEN r = 1 AND f = 1 AND m = 1 THEN 'Lost'
                ELSE 'Hibernating' END AS segment
    FROM cs
),
seg_share AS (
    SELECT count(*) FILTER (WHERE segment IN ('Hibernating', 'Lost')) AS sleeping,
           count(*) FILTER (WHERE segment IN ('Champions', 'Loyal Customers')) AS loyal,
           count(*) AS customers
    FROM seg
),
pay AS (
    SELECT CASE WHEN lower(p.payment_method) LIKE '%cod%' THEN 'COD' ELSE 'Digital' END AS category,
           coalesce(sum(CAST(p.total_payment * 100 AS HUGEINT)) FILTER (WHERE o.status = 'Selesai'), 0) AS rev,
           count(*) AS n
    FROM mart_orders o JOIN mart_payments p ON o.order_id = p.order_id
    GROUP BY p.payment_method
),
pay_share AS (
    SELECT coalesce(sum(rev) FILTER (WHERE category = 'COD'), 0) AS cod_rev, sum(rev) AS rev,
           coalesce(sum(n) FILTER (WHERE category = 'COD'), 0) AS cod_n, sum(n) AS n
    FROM pay
)
SELECT 'top_provinces_revenue_share' AS metric,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(top) * sign(total) * ((2 * abs(top) * 10000 + abs(total)) // (2 * abs(total))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS value
FROM prov_share
UNION ALL SELECT 'hibernating_lost_customer_share',
       CASE WHEN customers > 0 THEN CAST(CAST((2 * sleeping * 10000 + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END
FROM seg_share
UNION ALL SELECT 'champions_loyal_customer_share',
       CASE WHEN customers > 0 THEN CAST(CAST((2 * loyal * 10000 + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END
FROM seg_share
UNION ALL SELECT 'cod_revenue_share',
       CASE WHEN rev <> 0 THEN CAST(CAST(sign(cod_rev) * sign(rev) * ((2 * abs(cod_rev) * 10000 + abs(rev)) // (2 * abs(rev))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END
FROM pay_share
UNION ALL SELECT 'cod_order_share',
       CASE WHEN n > 0 THEN CAST(CAST((2 * cod_n * 10000 + n) // (2 * n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END
FROM pay_share
