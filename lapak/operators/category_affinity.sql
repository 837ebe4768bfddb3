-- Pairs of single categories within one completed order, with their lift.
WITH c AS (
    SELECT DISTINCT o.order_id, unnest(string_split(p.category_name, ', ')) AS category
    FROM mart_orders o JOIN mart_products p ON o.product_id = p.product_id
    WHERE o.status = 'Selesai'
),
k AS (SELECT DISTINCT order_id, category FROM c WHERE category <> ''),
s AS (SELECT category, count(*) AS n FROM k GROUP BY category),
t AS (SELECT count(DISTINCT order_id) AS n FROM k)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT n FROM t) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM k a JOIN k b ON a.order_id = b.order_id AND a.category < b.category
JOIN s x ON x.category = a.category
JOIN s y ON y.category = b.category
GROUP BY a.category, b.category
