-- Ranks, shares and revenue quartile (1 = highest revenue, ties by product id) per product.
WITH r AS (
    SELECT pr.product_id, pr.category_name, o.order_id, o.customer_id, o.status,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay
    FROM mart_products pr
    JOIN mart_orders o ON pr.product_id = o.product_id
    JOIN mart_payments p ON o.order_id = p.order_id
),
g AS (
    SELECT product_id, category_name,
           coalesce(sum(pay) FILTER (WHERE status = 'Selesai'), 0) AS rev,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'Batal') AS cancelled,
           count(DISTINCT customer_id) AS unique_customers
    FROM r GROUP BY product_id, category_name
),
t AS (SELECT sum(rev) AS rev_all, sum(total_orders) AS orders_all FROM g)
SELECT product_id, category_name,
       CAST(CAST(rev AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_revenue,
       total_orders, unique_customers,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY total_orders DESC) AS INTEGER) AS orders_rank,
       CAST(rank() OVER (ORDER BY unique_customers DESC) AS INTEGER) AS customers_rank,
       CAST(CAST((2 * cancelled * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2))
           AS cancellation_rate,
       CASE WHEN rev_all <> 0 THEN CAST(CAST(sign(rev) * sign(rev_all) * ((2 * abs(rev) * 10000 + abs(rev_all)) // (2 * abs(rev_all)))
                                           AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS revenue_share_pct,
       CAST(CAST((2 * total_orders * 10000 + orders_all) // (2 * orders_all) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2))
           AS orders_share_pct,
       CAST(ntile(4) OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS revenue_quartile
FROM g, t
