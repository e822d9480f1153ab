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
ot AS (
    SELECT o.order_id, c.customer_unique_id, c.customer_unique_id AS customer_name, c.customer_city, c.customer_state,
           o.purchase_ts AS order_purchase_timestamp, pay.v AS order_total_value
    FROM o JOIN c ON o.customer_id = c.customer_id
    JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS v FROM order_payments GROUP BY order_id) pay
      ON pay.order_id = o.order_id
)
SELECT customer_state, customer_city, count(*) AS paid_orders, CAST(sum(order_total_value) AS DECIMAL(38,2)) AS total_paid,
       round(sum(order_total_value) / count(*), 2)::DOUBLE AS avg_order_value
FROM ot GROUP BY customer_state, customer_city ORDER BY avg_order_value DESC NULLS LAST, customer_state, customer_city
