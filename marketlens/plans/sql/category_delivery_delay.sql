WITH o AS (
    SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS carrier_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered_ts,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS estimated_ts
    FROM (SELECT DISTINCT * FROM shop_orders)
),
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM products pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON nullif(trim(pr.product_category_name), '') = t.cat
),
oc AS (SELECT DISTINCT i.order_id, p.category FROM order_items i LEFT JOIN p ON i.product_id = p.product_id),
rows AS (
    SELECT oc.category, o.delivered_ts::DATE - o.estimated_ts::DATE AS delay
    FROM oc JOIN o ON oc.order_id = o.order_id WHERE o.order_status = 'delivered'
)
SELECT category, count(*) AS delivered_orders, count(delay) AS judged_orders,
       round(avg(delay::DECIMAL(20, 0)), 2)::DOUBLE AS avg_days_vs_estimate,
       count(*) FILTER (WHERE delay > 0) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE delay > 0) / nullif(count(delay), 0), 2) AS late_pct
FROM rows GROUP BY category ORDER BY category NULLS LAST
