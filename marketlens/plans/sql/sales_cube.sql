WITH c AS (
    SELECT p.product_id, t.product_category_name_english AS category
    FROM products p LEFT JOIN category_translation t ON trim(p.product_category_name) = trim(t.product_category_name)
),
rows AS (
    SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN strftime(try_cast(order_purchase_timestamp AS TIMESTAMP), '%Y') || '-Q' || quarter(try_cast(order_purchase_timestamp AS TIMESTAMP)) END AS quarter,
           trim(customer_state) AS customer_state, category, order_id, customer_unique_id, price + freight_value AS gross
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
    JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) USING (order_id)
    LEFT JOIN customers USING (customer_id) LEFT JOIN c USING (product_id)
    WHERE lower(trim(order_status)) = 'delivered'
)
SELECT grouping(quarter) = 1 AS all_quarters, grouping(customer_state) = 1 AS all_states, grouping(category) = 1 AS all_categories,
       quarter, customer_state, category, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS people, sum(gross) AS gross
FROM rows GROUP BY CUBE (quarter, customer_state, category)
