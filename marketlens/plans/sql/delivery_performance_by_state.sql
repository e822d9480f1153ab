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
                 trim(customer_city) AS customer_city, trim(customer_state) AS customer_state FROM customers)
SELECT c.customer_state, count(*) AS delivered_orders,
       round(avg(epoch(o.delivered_ts) - epoch(o.purchase_ts)) / 86400, 2) AS avg_delivery_days,
       count(*) FILTER (WHERE o.delivered_ts IS NOT NULL AND o.estimated_ts IS NOT NULL) AS judged_orders,
       count(*) FILTER (WHERE o.delivered_ts::DATE > o.estimated_ts::DATE) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE o.delivered_ts::DATE > o.estimated_ts::DATE)
             / nullif(count(*) FILTER (WHERE o.delivered_ts IS NOT NULL AND o.estimated_ts IS NOT NULL), 0), 2) AS late_pct
FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'
GROUP BY c.customer_state ORDER BY c.customer_state NULLS FIRST
