-- Rows breaking the declared keys, NOT NULL rules, length limits and foreign keys; only rules with violations.
SELECT table_name, column_name, rule, CAST(violating_rows AS BIGINT) AS violating_rows FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violating_rows FROM mart_customers
    UNION ALL SELECT 'customers', 'customer_id', 'length', count(*) FILTER (WHERE length(customer_id) > 32) FROM mart_customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_name IS NULL) AS violating_rows FROM mart_customers
    UNION ALL SELECT 'customers', 'customer_name', 'length', count(*) FILTER (WHERE length(customer_name) > 100) FROM mart_customers
    UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE city IS NULL) AS violating_rows FROM mart_customers
    UNION ALL SELECT 'customers', 'city', 'length', count(*) FILTER (WHERE length(city) > 100) FROM mart_customers
    UNION ALL SELECT 'customers' AS table_name, 'province' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE province IS NULL) AS violating_rows FROM mart_customers
    UNION ALL SELECT 'customers', 'province', 'length', count(*) FILTER (WHERE length(province) > 100) FROM mart_customers
    UNION ALL SELECT 'customers', 'phone', 'length', count(*) FILTER (WHERE length(phone) > 20) FROM mart_customers
    UNION ALL SELECT 'customers', 'customer_id', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM mart_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violating_rows FROM mart_products
    UNION ALL SELECT 'products', 'product_id', 'length', count(*) FILTER (WHERE length(product_id) > 32) FROM mart_products
    UNION ALL SELECT 'products' AS table_name, 'category_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_name IS NULL) AS violating_rows FROM mart_products
    UNION ALL SELECT 'products', 'category_name', 'length', count(*) FILTER (WHERE length(category_name) > 255) FROM mart_products
    UNION ALL SELECT 'products' AS table_name, 'num_categories' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE num_categories IS NULL) AS violating_rows FROM mart_products
    UNION ALL SELECT 'products', 'product_id', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM mart_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'shipping_methods' AS table_name, 'shipping_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipping_id IS NULL) AS violating_rows FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods', 'shipping_id', 'length', count(*) FILTER (WHERE length(shipping_id) > 32) FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods' AS table_name, 'method_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE method_name IS NULL) AS violating_rows FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods', 'method_name', 'length', count(*) FILTER (WHERE length(method_name) > 100) FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods', 'courier_name', 'length', count(*) FILTER (WHERE length(courier_name) > 100) FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods', 'service_type', 'length', count(*) FILTER (WHERE length(service_type) > 100) FROM mart_shipping_methods
    UNION ALL SELECT 'shipping_methods', 'shipping_id', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM mart_shipping_methods WHERE shipping_id IS NOT NULL GROUP BY shipping_id HAVING count(*) > 1)
    UNION ALL SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'order_id', 'length', count(*) FILTER (WHERE length(order_id) > 50) FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'customer_id', 'length', count(*) FILTER (WHERE length(customer_id) > 32) FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'product_id', 'length', count(*) FILTER (WHERE length(product_id) > 32) FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'shipping_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipping_id IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'shipping_id', 'length', count(*) FILTER (WHERE length(shipping_id) > 32) FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'total_qty' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_qty IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'total_weight_gr' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_weight_gr IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'total_returned_qty' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_returned_qty IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'status' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE status IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'status', 'length', count(*) FILTER (WHERE length(status) > 100) FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'order_timestamp' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_timestamp IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders' AS table_name, 'year_month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year_month IS NULL) AS violating_rows FROM mart_orders
    UNION ALL SELECT 'orders', 'year_month', 'length', count(*) FILTER (WHERE length(year_month) > 7) FROM mart_orders
    UNION ALL SELECT 'orders', 'source_file', 'length', count(*) FILTER (WHERE length(source_file) > 255) FROM mart_orders
    UNION ALL SELECT 'orders', 'order_id', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM mart_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE payment_id IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments', 'order_id', 'length', count(*) FILTER (WHERE length(order_id) > 50) FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE payment_method IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments', 'payment_method', 'length', count(*) FILTER (WHERE length(payment_method) > 100) FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'discount_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE discount_amount IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'shipping_paid_by_buyer' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE shipping_paid_by_buyer IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'estimated_shipping_discount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE estimated_shipping_discount IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'total_payment' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_payment IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments' AS table_name, 'estimated_shipping_cost' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE estimated_shipping_cost IS NULL) AS violating_rows FROM mart_payments
    UNION ALL SELECT 'payments', 'payment_id', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM mart_payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)
    UNION ALL SELECT 'orders', 'customer_id', 'foreign_key', count(*) FROM mart_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mart_customers y WHERE y.customer_id = x.customer_id)
    UNION ALL SELECT 'orders', 'product_id', 'foreign_key', count(*) FROM mart_orders x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mart_products y WHERE y.product_id = x.product_id)
    UNION ALL SELECT 'orders', 'shipping_id', 'foreign_key', count(*) FROM mart_orders x WHERE x.shipping_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mart_shipping_methods y WHERE y.shipping_id = x.shipping_id)
    UNION ALL SELECT 'payments', 'order_id', 'foreign_key', count(*) FROM mart_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mart_orders y WHERE y.order_id = x.order_id)
)
WHERE violating_rows > 0
ORDER BY table_name, column_name, rule
