WITH d AS (SELECT DISTINCT * FROM shop_orders),
t AS (
    SELECT order_id, nullif(lower(trim(order_status)), '') AS status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           (NOT (order_purchase_timestamp IS NULL OR trim(order_purchase_timestamp) = '' OR order_purchase_timestamp IN ('\N', '0000-00-00 00:00:00')) AND CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END IS NULL) OR (NOT (order_approved_at IS NULL OR trim(order_approved_at) = '' OR order_approved_at IN ('\N', '0000-00-00 00:00:00')) AND CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END IS NULL) OR (NOT (order_delivered_carrier_date IS NULL OR trim(order_delivered_carrier_date) = '' OR order_delivered_carrier_date IN ('\N', '0000-00-00 00:00:00')) AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END IS NULL) OR (NOT (order_delivered_customer_date IS NULL OR trim(order_delivered_customer_date) = '' OR order_delivered_customer_date IN ('\N', '0000-00-00 00:00:00')) AND CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END IS NULL) OR (NOT (order_estimated_delivery_date IS NULL OR trim(order_estimated_delivery_date) = '' OR order_estimated_delivery_date IN ('\N', '0000-00-00 00:00:00')) AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END IS NULL) AS unreadable
    FROM d
),
found AS (
    SELECT order_id, 'unreadable_time' AS anomaly FROM t WHERE unreadable
    UNION ALL SELECT order_id, 'approved_before_purchase' FROM t WHERE approved_ts < purchase_ts
    UNION ALL SELECT order_id, 'carrier_before_approval' FROM t WHERE carrier_ts < approved_ts
    UNION ALL SELECT order_id, 'delivered_before_carrier' FROM t WHERE delivered_ts < carrier_ts
    UNION ALL SELECT order_id, 'delivered_before_purchase' FROM t WHERE delivered_ts < purchase_ts
    UNION ALL SELECT order_id, 'delivered_without_time' FROM t WHERE status = 'delivered' AND delivered_ts IS NULL
)
SELECT DISTINCT order_id, anomaly FROM found ORDER BY order_id, anomaly
