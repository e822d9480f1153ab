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
    SELECT c.customer_unique_id AS person, year(o.purchase_ts) * 12 + month(o.purchase_ts) - 1 AS mi
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled' AND o.purchase_ts IS NOT NULL
      AND c.customer_unique_id IS NOT NULL
),
f AS (SELECT person, min(mi) AS first_mi FROM a GROUP BY person),
pm AS (SELECT DISTINCT a.person, a.mi, f.first_mi FROM a JOIN f ON a.person = f.person),
counts AS (SELECT first_mi, CAST(mi - first_mi AS INTEGER) AS months_since, count(*) AS active_people
           FROM pm GROUP BY first_mi, mi - first_mi),
sizes AS (SELECT first_mi, count(*) AS cohort_size FROM f GROUP BY first_mi)
SELECT printf('%04d-%02d', CAST(floor(c.first_mi / 12) AS INTEGER), CAST(c.first_mi % 12 + 1 AS INTEGER)) AS cohort_month, c.months_since, s.cohort_size, c.active_people,
       round(100.0 * c.active_people / s.cohort_size, 2) AS retention_pct
FROM counts c JOIN sizes s ON c.first_mi = s.first_mi
ORDER BY cohort_month, c.months_since
