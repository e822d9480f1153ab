SELECT 'shop_orders.customer_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(customer_id), '') AS ref FROM shop_orders) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(customer_id), '') AS ref FROM customers WHERE nullif(trim(customer_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'order_items.order_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(order_id), '') AS ref FROM order_items) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(order_id), '') AS ref FROM shop_orders WHERE nullif(trim(order_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'order_payments.order_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(order_id), '') AS ref FROM order_payments) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(order_id), '') AS ref FROM shop_orders WHERE nullif(trim(order_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'order_reviews.order_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(order_id), '') AS ref FROM order_reviews) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(order_id), '') AS ref FROM shop_orders WHERE nullif(trim(order_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'order_items.product_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(product_id), '') AS ref FROM order_items) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(product_id), '') AS ref FROM products WHERE nullif(trim(product_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'order_items.seller_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(seller_id), '') AS ref FROM order_items) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(seller_id), '') AS ref FROM sellers WHERE nullif(trim(seller_id), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'products.product_category_name' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT nullif(trim(product_category_name), '') AS ref FROM products) ch
LEFT JOIN (SELECT DISTINCT nullif(trim(product_category_name), '') AS ref FROM category_translation WHERE nullif(trim(product_category_name), '') IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'customers.customer_zip_code_prefix' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT customer_zip_code_prefix AS ref FROM customers) ch
LEFT JOIN (SELECT DISTINCT geolocation_zip_code_prefix AS ref FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) pa ON ch.ref = pa.ref
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_rows,
       count(DISTINCT ch.ref) FILTER (WHERE ch.ref IS NOT NULL AND pa.ref IS NULL) AS orphan_values
FROM (SELECT seller_zip_code_prefix AS ref FROM sellers) ch
LEFT JOIN (SELECT DISTINCT geolocation_zip_code_prefix AS ref FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) pa ON ch.ref = pa.ref
ORDER BY link
