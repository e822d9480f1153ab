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
pr AS (
    SELECT product_id,
           min(CASE WHEN regexp_full_match(trim(product_photos_qty), '\d+(\.0+)?')
                    THEN TRY_CAST(regexp_extract(trim(product_photos_qty), '^(\d+)', 1) AS INTEGER) END) AS photos
    FROM products GROUP BY product_id
),
pairs AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items i
    JOIN o ON i.order_id = o.order_id WHERE o.order_status = 'delivered'
),
rows AS (
    SELECT pr.product_id, pr.photos, s.order_score,
           CASE WHEN pr.photos = 0 THEN '0' WHEN pr.photos = 1 THEN '1' WHEN pr.photos BETWEEN 2 AND 3 THEN '2-3'
                WHEN pr.photos BETWEEN 4 AND 6 THEN '4-6' WHEN pr.photos >= 7 THEN '7+' END AS photo_band
    FROM pairs JOIN pr ON pairs.product_id = pr.product_id LEFT JOIN s ON pairs.order_id = s.order_id
)
SELECT photo_band, count(DISTINCT product_id) AS products, count(*) AS order_products,
       count(order_score) AS reviewed, round(avg(order_score), 2) AS avg_review_score,
       count(*) FILTER (WHERE order_score <= 2) AS low_score,
       round(100.0 * count(*) FILTER (WHERE order_score <= 2) / nullif(count(order_score), 0), 2) AS low_score_pct
FROM rows GROUP BY photo_band ORDER BY min(photos) NULLS FIRST
