WITH i AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items
),
r AS (
    SELECT order_id, order_item_id, sum(refund_value) AS refund_value
    FROM (SELECT DISTINCT ON (refund_id) * FROM refunds) GROUP BY ALL
),
c AS (
    SELECT p.product_id, tr.product_category_name_english AS category
    FROM products p LEFT JOIN category_translation tr ON trim(tr.product_category_name) = trim(p.product_category_name)
),
rows AS (
    SELECT i.seller_id, c.category, i.price, r.order_id IS NOT NULL AS is_refunded, r.refund_value
    FROM i LEFT JOIN r USING (order_id, order_item_id) LEFT JOIN c ON c.product_id = i.product_id
),
levels AS (
    SELECT 'category' AS level, category AS name, price, is_refunded, refund_value FROM rows
    UNION ALL
    SELECT 'seller', seller_id, price, is_refunded, refund_value FROM rows
),
sums AS (
    SELECT level, name, count(*) AS items, count(*) FILTER (WHERE is_refunded) AS refunded_items,
           coalesce(sum(price), 0) AS sales, coalesce(sum(refund_value), 0) AS refunded
    FROM levels GROUP BY ALL
)
SELECT level, name, items, refunded_items,
       ((20000 * refunded_items + items) // (2 * items)) / 100 AS refund_rate_pct,
       sales::DECIMAL(38,2) AS sales, refunded::DECIMAL(38,2) AS refunded,
       CASE WHEN sales > 0 THEN (((100 * refunded)::HUGEINT * 20000 + (100 * sales)::HUGEINT) // (2 * (100 * sales)::HUGEINT)) / 100 END AS refunded_value_pct
FROM sums
