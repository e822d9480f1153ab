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
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                                     order_id ASC NULLS LAST, review_score DESC NULLS LAST) AS rn
        FROM order_reviews) WHERE rn = 1
),
d AS (
    SELECT date_diff('day', o.estimated_ts::DATE, o.delivered_ts::DATE) AS dd, r.review_score
    FROM o JOIN r ON o.order_id = r.order_id
    WHERE o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL AND o.estimated_ts IS NOT NULL
)
SELECT CASE WHEN dd < 0 THEN 'early' WHEN dd = 0 THEN 'on_the_day' WHEN dd <= 3 THEN 'late_1_3'
            WHEN dd <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS band,
       count(*) AS reviews, count(review_score) AS scored, round(avg(review_score), 2) AS avg_score,
       round(100.0 * count(*) FILTER (WHERE review_score <= 2) / nullif(count(review_score), 0), 2) AS low_score_pct
FROM d GROUP BY 1
