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
i AS (SELECT DISTINCT *, price + freight_value AS gross FROM order_items),
q AS (
    SELECT year(o.purchase_ts) || '-Q' || quarter(o.purchase_ts) AS quarter, c.customer_state,
           count(*) AS items, sum(i.gross) AS g
    FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.purchase_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT quarter, customer_state, items, round(g, 2)::DOUBLE AS gross,
       round(100.0 * g / nullif(sum(g) OVER (PARTITION BY quarter), 0), 2) AS share_pct
FROM q ORDER BY quarter, customer_state NULLS FIRST
