WITH lv AS (
WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
c AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
                 trim(customer_city) AS customer_city, trim(customer_state) AS customer_state FROM customers),
ot AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_unique_id AS customer_name, c.customer_city, c.customer_state,
           o.purchase_ts AS order_purchase_timestamp, pay.v AS order_total_value
    FROM o JOIN c ON o.customer_id = c.customer_id
    JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS v FROM order_payments GROUP BY order_id) pay
      ON pay.order_id = o.order_id
)
SELECT customer_unique_id, customer_name, customer_city, customer_state,
       (CAST(200 * sum(order_total_value) AS HUGEINT) + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id)) / 100.0 AS avg_order_value,
       CAST(sum(order_total_value) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       CAST(date_diff('day', min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE) AS BIGINT) AS total_stay_days
FROM ot GROUP BY ALL
),
seg AS (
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
c AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
                 trim(customer_city) AS customer_city, trim(customer_state) AS customer_state FROM customers),
rfm AS (
    SELECT c.customer_unique_id,
           CAST(date_diff('day', min(o.purchase_ts)::DATE, max(o.purchase_ts)::DATE) AS BIGINT) AS recency,
           count(DISTINCT o.order_id) AS frequency,
           (CAST(200 * sum(i.gross) AS HUGEINT) + count(i.gross)) // (2 * count(i.gross)) / 100.0 AS monetary,
           CASE WHEN count(DISTINCT o.order_id) = 1 THEN 'One-Time Buyer' ELSE 'Repeat Buyer' END AS buyer_type
    FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
),
tiles AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS INTEGER) AS recency_tile,
           CAST(ntile(5) OVER (ORDER BY frequency DESC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS INTEGER) AS frequency_tile,
           CAST(ntile(5) OVER (ORDER BY monetary DESC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS INTEGER) AS monetary_tile
    FROM rfm
)
SELECT customer_unique_id, recency, frequency, monetary, buyer_type, recency_tile, frequency_tile, monetary_tile,
       recency_tile::VARCHAR || '-' || frequency_tile::VARCHAR || '-' || monetary_tile::VARCHAR AS rfm_score_string,
       CASE WHEN recency_tile = 5 AND frequency_tile = 5 AND monetary_tile = 5 THEN 'Champions'
            WHEN recency_tile = 5 AND frequency_tile >= 4 THEN 'Loyal Customers'
            WHEN recency_tile >= 4 AND frequency_tile <= 3 THEN 'Potential Loyalist'
            WHEN recency_tile >= 3 AND frequency_tile >= 3 AND monetary_tile >= 3 THEN 'Need Attention'
            WHEN recency_tile = 1 AND frequency_tile = 1 AND monetary_tile = 1 THEN 'Lost'
            WHEN recency_tile <= 2 AND frequency_tile <= 2 THEN 'At Risk'
            ELSE 'Others' END AS rfm_segment
FROM tiles ORDER BY customer_unique_id NULLS FIRST
)
SELECT lv.customer_unique_id, lv.customer_name, lv.customer_city, lv.customer_state, lv.avg_order_value AS AOV,
       lv.total_revenue, lv.total_orders, lv.total_stay_days, seg.recency, seg.frequency, seg.monetary,
       seg.rfm_score_string, seg.buyer_type, seg.rfm_segment
FROM lv JOIN seg ON lv.customer_unique_id = seg.customer_unique_id
ORDER BY lv.total_revenue DESC NULLS LAST, lv.customer_unique_id, lv.customer_city, lv.customer_state
