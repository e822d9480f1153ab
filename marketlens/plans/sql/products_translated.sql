WITH 
pr AS (SELECT DISTINCT ON (product_id) product_id, nullif(trim(product_category_name), '') AS product_category_name FROM products),
t AS (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
             product_category_name_english FROM category_translation WHERE nullif(trim(product_category_name), '') IS NOT NULL)
SELECT pr.product_id, pr.product_category_name, t.product_category_name_english
FROM pr LEFT JOIN t ON pr.product_category_name = t.cat ORDER BY product_id
