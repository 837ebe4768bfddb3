-- Per product over product-order-payment rows of any status.
WITH r AS (
    SELECT pr.product_id, pr.category_name, pr.num_categories, o.order_id, o.customer_id, o.status, o.total_qty,
           o.order_timestamp,
           CAST(p.total_payment * 100 AS HUGEINT) AS pay,
           CAST(p.discount_amount * 100 AS HUGEINT) AS disc
    FROM mart_products pr
    JOIN mart_orders o ON pr.product_id = o.product_id
    JOIN mart_payments p ON o.order_id = p.order_id
)
SELECT product_id, category_name, num_categories,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (WHERE status = 'Selesai') AS completed_orders,
       count(*) FILTER (WHERE status = 'Batal') AS cancelled_orders,
       CAST(coalesce(sum(total_qty) FILTER (WHERE status = 'Selesai'), 0) AS BIGINT) AS total_items_sold,
       CAST(CAST(coalesce(sum(pay) FILTER (WHERE status = 'Selesai'), 0) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_revenue,
       CAST(sum(pay) FILTER (WHERE status = 'Selesai') AS DOUBLE) / count(pay) FILTER (WHERE status = 'Selesai') / 100
           AS avg_order_value,
       CAST(CAST(coalesce(sum(disc) FILTER (WHERE status = 'Selesai'), 0) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(25, 2)) AS total_discount,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT customer_id) FILTER (WHERE status = 'Selesai') AS paying_customers,
       min(order_timestamp) AS first_order_date,
       max(order_timestamp) AS last_order_date
FROM r
GROUP BY product_id, category_name, num_categories
