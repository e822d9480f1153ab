WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
i AS (SELECT DISTINCT *, price + freight_value AS gross FROM order_items),
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM (SELECT DISTINCT ON (product_id) product_id, nullif(trim(product_category_name), '') AS cat FROM products) pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON pr.cat = t.cat
),
r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                                     order_id ASC NULLS LAST, review_score DESC NULLS LAST) AS rn
        FROM order_reviews) WHERE rn = 1
)
SELECT i.seller_id AS seller_name, p.category, count(*) AS total_sales_volume,
       CAST(floor(sum(i.price)) AS BIGINT) AS total_sales, round(avg(r.review_score), 2) AS avg_review_score,
       count(r.review_id) AS total_reviews, count(*) AS total_orders,
       count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders,
       round(100.0 * count(*) FILTER (WHERE o.order_status = 'canceled') / count(*), 2) AS cancellation_rate_pct
FROM i JOIN (SELECT DISTINCT seller_id FROM sellers) s ON i.seller_id = s.seller_id
JOIN p ON i.product_id = p.product_id JOIN o ON i.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
GROUP BY i.seller_id, p.category
ORDER BY total_sales DESC, seller_name, category NULLS LAST
