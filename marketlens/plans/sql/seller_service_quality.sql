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
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                                     order_id ASC NULLS LAST, review_score DESC NULLS LAST) AS rn
        FROM order_reviews) WHERE rn = 1
),
so AS (SELECT DISTINCT seller_id, order_id FROM i),
sc AS (SELECT order_id, avg(review_score) AS s FROM r WHERE review_score IS NOT NULL GROUP BY order_id)
SELECT so.seller_id, count(*) AS orders, count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders,
       round(100.0 * count(*) FILTER (WHERE o.order_status = 'canceled') / count(*), 2) AS cancellation_rate_pct,
       count(sc.s) AS reviewed_orders, round(avg(sc.s)::DECIMAL(18, 9), 2)::DOUBLE AS avg_review_score
FROM so LEFT JOIN o ON so.order_id = o.order_id LEFT JOIN sc ON sc.order_id = so.order_id
GROUP BY so.seller_id ORDER BY so.seller_id
