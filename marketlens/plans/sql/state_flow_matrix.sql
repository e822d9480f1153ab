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
rows AS (
    SELECT trim(s.seller_state) AS seller_state, c.customer_state, i.order_id, i.gross,
           epoch(o.delivered_ts) - epoch(o.purchase_ts) AS secs
    FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
    JOIN sellers s ON i.seller_id = s.seller_id
    WHERE o.order_status = 'delivered'
),
per_order AS (
    SELECT seller_state, customer_state, order_id, min(secs) AS secs
    FROM rows GROUP BY seller_state, customer_state, order_id
),
d AS (
    SELECT seller_state, customer_state, round(avg(secs) / 86400, 2) AS avg_delivery_days
    FROM per_order GROUP BY seller_state, customer_state
)
SELECT r.seller_state, r.customer_state, count(*) AS items, count(DISTINCT r.order_id) AS orders,
       sum(r.gross)::DECIMAL(38, 2) AS gross, any_value(d.avg_delivery_days) AS avg_delivery_days
FROM rows r JOIN d ON r.seller_state IS NOT DISTINCT FROM d.seller_state
                  AND r.customer_state IS NOT DISTINCT FROM d.customer_state
GROUP BY r.seller_state, r.customer_state ORDER BY r.seller_state NULLS FIRST, r.customer_state NULLS FIRST
