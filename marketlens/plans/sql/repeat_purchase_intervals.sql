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
a AS (
    SELECT c.customer_unique_id AS person, o.purchase_ts
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled' AND o.purchase_ts IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
g AS (
    SELECT person, purchase_ts,
           purchase_ts::DATE - (lag(purchase_ts) OVER (PARTITION BY person ORDER BY purchase_ts))::DATE AS gap
    FROM a
)
SELECT person AS customer_unique_id, count(*) AS n_orders, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, round(avg(gap), 2) AS mean_gap_days,
       CAST(max(purchase_ts)::DATE - min(purchase_ts)::DATE AS INTEGER) AS first_to_last_days
FROM g GROUP BY person HAVING count(*) >= 2 ORDER BY person
