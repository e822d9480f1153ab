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
    SELECT DISTINCT ON (review_id) review_id, order_id, review_score FROM order_reviews
    ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score DESC NULLS LAST
),
scores AS (SELECT order_id, avg(review_score::DOUBLE) AS score FROM r WHERE review_score IS NOT NULL GROUP BY order_id),
st AS (SELECT DISTINCT trim(s.seller_state) AS seller_state, i.order_id FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id),
rows AS (
    SELECT st.seller_state, scores.score FROM st JOIN o ON st.order_id = o.order_id
    LEFT JOIN scores ON st.order_id = scores.order_id WHERE o.order_status = 'delivered'
)
SELECT seller_state, count(*) AS delivered_orders, count(score) AS reviewed_orders,
       round(avg(score), 2) AS avg_review_score, count(*) FILTER (WHERE score <= 2) AS low_score_orders,
       round(100.0 * count(*) FILTER (WHERE score <= 2) / nullif(count(score), 0), 2) AS low_score_pct
FROM rows GROUP BY seller_state ORDER BY seller_state NULLS FIRST
