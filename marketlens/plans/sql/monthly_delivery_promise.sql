WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
d AS (
    SELECT strftime(purchase_ts, '%Y-%m') AS month,
           estimated_ts::DATE - purchase_ts::DATE AS promised,
           epoch(delivered_ts) - epoch(purchase_ts) AS secs,
           estimated_ts::DATE - delivered_ts::DATE AS slack
    FROM o
    WHERE order_status = 'delivered' AND purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL
)
SELECT month, count(*) AS orders,
       round(avg(promised::DECIMAL(20, 0)), 2)::DOUBLE AS avg_promised_days,
       round(avg(secs) / 86400, 2) AS avg_actual_days,
       round(avg(slack::DECIMAL(20, 0)), 2)::DOUBLE AS avg_slack_days,
       count(*) FILTER (WHERE slack < 0) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE slack < 0) / count(*), 2) AS late_pct
FROM d GROUP BY month ORDER BY month
