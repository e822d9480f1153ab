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
r AS (
    SELECT DISTINCT ON (review_id) review_id, order_id, review_score
    FROM order_reviews
    ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score DESC NULLS LAST
),
s AS (SELECT order_id, avg(review_score::DOUBLE) AS order_score FROM r WHERE review_score IS NOT NULL GROUP BY order_id),
per_order AS (SELECT seller_id, order_id, sum(price) AS p FROM i GROUP BY seller_id, order_id),
rows AS (
    SELECT po.seller_id, po.p, o.order_status, o.delivered_ts, o.estimated_ts, s.order_score,
           o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL AND o.estimated_ts IS NOT NULL AS judged
    FROM per_order po LEFT JOIN o ON po.order_id = o.order_id LEFT JOIN s ON po.order_id = s.order_id
)
SELECT seller_id, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       sum(p) FILTER (WHERE order_status = 'delivered')::DECIMAL(38, 2) AS delivered_sales,
       round(100.0 * count(*) FILTER (WHERE judged AND delivered_ts::DATE <= estimated_ts::DATE)
             / nullif(count(*) FILTER (WHERE judged), 0), 2) AS on_time_pct,
       round(avg(order_score)::DECIMAL(18, 9), 2)::DOUBLE AS avg_review_score,
       round(100.0 * count(*) FILTER (WHERE order_status = 'canceled') / count(*), 2) AS cancellation_rate_pct
FROM rows GROUP BY seller_id ORDER BY seller_id
