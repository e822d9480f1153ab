WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
r AS (
    SELECT DISTINCT ON (review_id) review_id, order_id, review_score
    FROM order_reviews
    ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score DESC NULLS LAST
),
s AS (SELECT order_id, avg(review_score::DOUBLE) AS order_score FROM r WHERE review_score IS NOT NULL GROUP BY order_id),
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM products pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON nullif(trim(pr.product_category_name), '') = t.cat
),
oc AS (SELECT DISTINCT p.category, i.order_id FROM order_items i LEFT JOIN p ON i.product_id = p.product_id),
rows AS (
    SELECT oc.category, o.order_status, s.order_score
    FROM oc LEFT JOIN o ON oc.order_id = o.order_id LEFT JOIN s ON oc.order_id = s.order_id
)
SELECT category, count(*) AS orders, count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       round(100.0 * count(*) FILTER (WHERE order_status = 'canceled') / count(*), 2) AS cancellation_rate_pct,
       count(order_score) AS reviewed_orders, round(avg(order_score), 2) AS avg_review_score
FROM rows GROUP BY category ORDER BY category NULLS LAST
