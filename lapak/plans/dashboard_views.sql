-- The dashboard views, read from the stored tables whenever they are queried. Names in braces stand for the tables.
-- Money is summed exactly and rounded at the end, half away from zero; order counts are distinct order ids.
-- Orders and payments are merged: by the size of its compressed files, a large table can pass for one small enough to broadcast.

CREATE OR REPLACE VIEW vw_dashboard_executive AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ o.order_id, o.customer_id, o.product_id, o.order_timestamp, o.total_qty, p.total_payment, p.discount_amount,
           o.status <=> 'Selesai' AS done, o.status <=> 'Batal' AS cancelled
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id JOIN {products} d ON o.product_id = d.product_id
)
SELECT count(DISTINCT order_id) AS total_orders,
       CAST(sum(int(done)) AS bigint) AS completed_orders,
       CAST(sum(int(cancelled)) AS bigint) AS cancelled_orders,
       CAST(round(try_divide(CAST(sum(int(cancelled)) AS decimal(20)) * 100, CAST(count(*) AS decimal(20))), 2) AS decimal(10, 2)) AS cancellation_rate_pct,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products,
       CAST(round(sum(if(done, coalesce(total_payment, 0), 0)), 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)), CAST(count(if(done, total_payment, NULL)) AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       CAST(sum(if(done, coalesce(total_qty, 0), 0)) AS bigint) AS total_items_sold,
       CAST(round(sum(if(done, coalesce(discount_amount, 0), 0)), 0) AS decimal(25)) AS total_discounts,
       to_date(min(order_timestamp)) AS first_order_date,
       to_date(max(order_timestamp)) AS last_order_date
FROM joined;

CREATE OR REPLACE VIEW vw_revenue_monthly AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ o.order_id, o.customer_id, o.total_qty, p.total_payment, CAST(trunc(to_date(o.order_timestamp), 'month') AS date) AS order_month,
           o.status <=> 'Selesai' AS done, o.status <=> 'Batal' AS cancelled
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id
    WHERE o.order_timestamp IS NOT NULL
)
SELECT order_month, date_format(order_month, 'yyyy-MM') AS year_month, year(order_month) AS order_year, month(order_month) AS order_month_num,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(int(done)) AS bigint) AS completed_orders,
       CAST(sum(int(cancelled)) AS bigint) AS cancelled_orders,
       CAST(round(sum(if(done, coalesce(total_payment, 0), 0)), 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)), CAST(count(if(done, total_payment, NULL)) AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       CAST(sum(if(done, coalesce(total_qty, 0), 0)) AS bigint) AS total_items_sold,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT if(done, customer_id, NULL)) AS paying_customers
FROM joined
GROUP BY order_month
ORDER BY order_month;

CREATE OR REPLACE VIEW vw_rfm_summary AS
WITH bought AS (
    SELECT /*+ MERGE(p) */ o.customer_id, o.order_id, o.order_timestamp, p.total_payment
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id
    WHERE o.status = 'Selesai'
),
customer AS (
    SELECT b.customer_id, c.city, c.province,
           datediff((SELECT to_date(max(order_timestamp)) FROM {orders} WHERE status = 'Selesai'), to_date(max(b.order_timestamp))) AS recency_days,
           count(DISTINCT b.order_id) AS frequency, CAST(sum(b.total_payment) AS decimal(25, 2)) AS monetary
    FROM bought b JOIN {customers} c ON b.customer_id = c.customer_id
    GROUP BY b.customer_id, c.city, c.province
),
-- A customer stands for one city and province, so few rows pass these windows.
scored AS (
    SELECT *, ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r_score,
           ntile(4) OVER (ORDER BY frequency, customer_id) AS f_score,
           ntile(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS m_score
    FROM customer
),
named AS (
    SELECT *, {segment} AS segment FROM scored
),
grouped AS (
    SELECT segment, count(*) AS customer_count, sum(recency_days) AS days, count(recency_days) AS days_n, sum(frequency) AS times,
           CAST(sum(monetary) AS decimal(25, 2)) AS money, count(monetary) AS money_n
    FROM named GROUP BY segment
)
SELECT segment, customer_count,
       CAST(round(try_divide(CAST(customer_count AS decimal(20)) * 100, CAST(sum(customer_count) OVER () AS decimal(20))), 2) AS decimal(10, 2)) AS customer_pct,
       CAST(round(try_divide(CAST(days AS decimal(25, 2)), CAST(days_n AS decimal(20))), 0) AS decimal(25)) AS avg_recency_days,
       CAST(round(try_divide(CAST(times AS decimal(25, 2)), CAST(customer_count AS decimal(20))), 1) AS decimal(25, 1)) AS avg_frequency,
       CAST(round(try_divide(money, CAST(money_n AS decimal(20))), 0) AS decimal(25)) AS avg_monetary,
       CAST(round(money, 0) AS decimal(25)) AS total_monetary,
       CAST(round(try_divide(money * 100, CAST(sum(money) OVER () AS decimal(25, 2))), 2) AS decimal(10, 2)) AS revenue_pct
FROM grouped
ORDER BY total_monetary DESC NULLS LAST, segment;

CREATE OR REPLACE VIEW vw_shipping_summary AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ s.courier_name, s.service_type, o.order_id, p.total_payment, p.shipping_paid_by_buyer,
           o.status <=> 'Selesai' AS done, o.status <=> 'Batal' AS cancelled
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id LEFT JOIN {shipping_methods} s ON o.shipping_id = s.shipping_id
),
grouped AS (
    SELECT courier_name, service_type, count(DISTINCT order_id) AS total_orders, count(*) AS pairs,
           CAST(sum(int(done)) AS bigint) AS completed_orders, CAST(sum(int(cancelled)) AS bigint) AS cancelled_orders,
           sum(if(done, coalesce(total_payment, 0), 0)) AS revenue, CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)) AS paid,
           count(if(done, total_payment, NULL)) AS paid_n, CAST(sum(if(done, shipping_paid_by_buyer, NULL)) AS decimal(25, 2)) AS fee,
           count(if(done, shipping_paid_by_buyer, NULL)) AS fee_n
    FROM joined GROUP BY courier_name, service_type
)
SELECT coalesce(courier_name, 'Unknown') AS courier, coalesce(service_type, 'Unknown') AS service_type,
       total_orders, completed_orders, cancelled_orders,
       CAST(round(try_divide(CAST(cancelled_orders AS decimal(20)) * 100, CAST(pairs AS decimal(20))), 2) AS decimal(10, 2)) AS cancellation_rate_pct,
       CAST(round(revenue, 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(paid, CAST(paid_n AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       CAST(round(try_divide(fee, CAST(fee_n AS decimal(20))), 0) AS decimal(25)) AS avg_shipping_cost,
       CAST(round(try_divide(CAST(pairs AS decimal(20)) * 100, CAST(sum(pairs) OVER () AS decimal(20))), 2) AS decimal(10, 2)) AS order_share_pct
FROM grouped
ORDER BY total_orders DESC, lower(courier), courier, lower(service_type), service_type;

CREATE OR REPLACE VIEW vw_payment_summary AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ p.payment_method, o.order_id, p.total_payment, p.discount_amount, o.status <=> 'Selesai' AS done, o.status <=> 'Batal' AS cancelled
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id
),
grouped AS (
    SELECT payment_method, count(DISTINCT order_id) AS total_orders, count(*) AS pairs,
           CAST(sum(int(done)) AS bigint) AS completed_orders, CAST(sum(int(cancelled)) AS bigint) AS cancelled_orders,
           sum(if(done, coalesce(total_payment, 0), 0)) AS revenue, CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)) AS paid,
           count(if(done, total_payment, NULL)) AS paid_n, sum(if(done, coalesce(discount_amount, 0), 0)) AS discounts
    FROM joined GROUP BY payment_method
)
SELECT payment_method, if(coalesce(payment_method ILIKE '%cod%', false), 'COD', 'Digital') AS payment_category,
       total_orders, completed_orders, cancelled_orders,
       CAST(round(try_divide(CAST(cancelled_orders AS decimal(20)) * 100, CAST(pairs AS decimal(20))), 2) AS decimal(10, 2)) AS cancellation_rate_pct,
       CAST(round(revenue, 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(paid, CAST(paid_n AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       CAST(round(discounts, 0) AS decimal(25)) AS total_discounts,
       CAST(round(try_divide(CAST(pairs AS decimal(20)) * 100, CAST(sum(pairs) OVER () AS decimal(20))), 2) AS decimal(10, 2)) AS order_share_pct
FROM grouped
ORDER BY revenue DESC, payment_method NULLS LAST;

CREATE OR REPLACE VIEW vw_category_summary AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ d.category_name, o.order_id, o.customer_id, o.total_qty, p.total_payment, o.status <=> 'Selesai' AS done
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id JOIN {products} d ON o.product_id = d.product_id
),
grouped AS (
    SELECT category_name, count(DISTINCT order_id) AS total_orders, CAST(sum(int(done)) AS bigint) AS completed_orders,
           sum(if(done, coalesce(total_payment, 0), 0)) AS revenue, CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)) AS paid,
           count(if(done, total_payment, NULL)) AS paid_n, CAST(sum(if(done, coalesce(total_qty, 0), 0)) AS bigint) AS total_items_sold,
           count(DISTINCT customer_id) AS unique_customers
    FROM joined GROUP BY category_name
)
SELECT category_name, total_orders, completed_orders,
       CAST(round(revenue, 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(paid, CAST(paid_n AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       total_items_sold, unique_customers, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM grouped
ORDER BY revenue_rank, category_name;

CREATE OR REPLACE VIEW vw_province_summary AS
WITH joined AS (
    SELECT /*+ MERGE(p) */ c.province, o.order_id, o.customer_id, p.total_payment, o.status <=> 'Selesai' AS done, o.status <=> 'Batal' AS cancelled
    FROM {orders} o JOIN {payments} p ON o.order_id = p.order_id JOIN {customers} c ON o.customer_id = c.customer_id
),
grouped AS (
    SELECT province, count(DISTINCT order_id) AS total_orders, CAST(sum(int(done)) AS bigint) AS completed_orders,
           CAST(sum(int(cancelled)) AS bigint) AS cancelled_orders, CAST(sum(if(done, coalesce(total_payment, 0), 0)) AS decimal(25, 2)) AS revenue,
           CAST(sum(if(done, total_payment, NULL)) AS decimal(25, 2)) AS paid, count(if(done, total_payment, NULL)) AS paid_n,
           count(DISTINCT customer_id) AS unique_customers
    FROM joined GROUP BY province
)
SELECT province, total_orders, completed_orders, cancelled_orders,
       CAST(round(revenue, 0) AS decimal(25)) AS total_revenue,
       CAST(round(try_divide(paid, CAST(paid_n AS decimal(20))), 0) AS decimal(25)) AS avg_order_value,
       unique_customers, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       CAST(round(try_divide(revenue * 100, CAST(sum(revenue) OVER () AS decimal(25, 2))), 2) AS decimal(10, 2)) AS revenue_share_pct
FROM grouped
ORDER BY revenue_rank, province
