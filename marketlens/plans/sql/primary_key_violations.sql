SELECT 'shop_orders' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN order_id IS NULL THEN NULL ELSE order_id END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'order_items' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN NULL ELSE concat_ws('|', order_id::VARCHAR, order_item_id::VARCHAR) END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM order_items GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'customers' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN customer_id IS NULL THEN NULL ELSE customer_id END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM customers GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN review_id IS NULL THEN NULL ELSE review_id END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM order_reviews GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'products' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN product_id IS NULL THEN NULL ELSE product_id END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'category_translation' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN product_category_name IS NULL THEN NULL ELSE product_category_name END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM category_translation GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
UNION ALL
SELECT 'sellers' AS table_name, key_value, sum(n)::BIGINT AS n_rows, count(*) = 1 AS identical_rows
FROM (SELECT CASE WHEN seller_id IS NULL THEN NULL ELSE seller_id END AS key_value, n
      FROM (SELECT *, count(*) AS n FROM sellers GROUP BY ALL) d) k
GROUP BY key_value HAVING key_value IS NULL OR sum(n) > 1
ORDER BY table_name, key_value NULLS FIRST
