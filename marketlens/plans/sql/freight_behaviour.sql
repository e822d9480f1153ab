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
per_order AS (
    SELECT order_id, count(*) AS n_items, sum(gross) AS order_gross,
           sum(freight_value) FILTER (WHERE price IS NOT NULL AND freight_value IS NOT NULL) AS f,
           sum(price) FILTER (WHERE price IS NOT NULL AND freight_value IS NOT NULL) AS p
    FROM i GROUP BY order_id
),
rows AS (
    SELECT po.*, o.order_status,
           CASE WHEN po.f / po.p < 0.10 THEN '0' WHEN po.f / po.p < 0.25 THEN '0.1'
                WHEN po.f / po.p < 0.50 THEN '0.25' ELSE '0.5' END AS band
    FROM per_order po LEFT JOIN o ON po.order_id = o.order_id
    WHERE po.p IS NOT NULL AND po.p <> 0
)
SELECT band, count(*) AS orders, round(avg(n_items), 2) AS avg_items, round(avg(order_gross), 2)::DOUBLE AS avg_order_gross,
       round(100.0 * count(*) FILTER (WHERE order_status = 'canceled') / count(*), 2) AS cancellation_rate_pct
FROM rows GROUP BY band ORDER BY band::DOUBLE
