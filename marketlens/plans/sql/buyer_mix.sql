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
)
SELECT buyer_type, count(*) AS people, sum(frequency)::BIGINT AS orders,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_of_people_pct,
       round(sum(frequency) / count(*), 2)::DOUBLE AS orders_per_person
FROM rfm GROUP BY buyer_type ORDER BY buyer_type
