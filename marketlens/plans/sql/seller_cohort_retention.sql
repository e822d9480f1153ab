WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
sm AS (
    SELECT DISTINCT i.seller_id, year(o.purchase_ts) * 12 + month(o.purchase_ts) - 1 AS mi
    FROM order_items i JOIN o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL AND o.order_status IS NOT NULL AND o.order_status <> 'canceled'
      AND o.purchase_ts IS NOT NULL
),
f AS (SELECT seller_id, min(mi) AS first_mi FROM sm GROUP BY seller_id),
counts AS (
    SELECT f.first_mi, CAST(sm.mi - f.first_mi AS INTEGER) AS months_since, count(*) AS active_sellers
    FROM sm JOIN f ON sm.seller_id = f.seller_id GROUP BY f.first_mi, sm.mi - f.first_mi
),
sizes AS (SELECT first_mi, active_sellers AS cohort_size FROM counts WHERE months_since = 0)
SELECT printf('%04d-%02d', CAST(floor(c.first_mi / 12) AS INTEGER), CAST(c.first_mi % 12 + 1 AS INTEGER)) AS cohort_month,
       c.months_since, s.cohort_size, c.active_sellers,
       round(100.0 * c.active_sellers / s.cohort_size, 2) AS retention_pct
FROM counts c LEFT JOIN sizes s ON c.first_mi = s.first_mi
ORDER BY cohort_month, c.months_since
