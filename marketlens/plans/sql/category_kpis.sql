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
c AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
                 trim(customer_city) AS customer_city, trim(customer_state) AS customer_state FROM customers),
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM (SELECT DISTINCT ON (product_id) product_id, nullif(trim(product_category_name), '') AS cat FROM products) pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON pr.cat = t.cat
),
z AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
           count(*) AS n_samples
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
),
rows AS (
    SELECT p.category, i.order_id, i.price, i.freight_value,
           epoch(o.delivered_ts) - epoch(o.purchase_ts) AS secs,
           111.32 * sqrt(power(cz.lat - sz.lat, 2) + power(cos(radians((cz.lat + sz.lat) / 2)) * (cz.lng - sz.lng), 2)) AS km
    FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
    JOIN c ON o.customer_id = c.customer_id JOIN sellers s ON i.seller_id = s.seller_id
    JOIN z cz ON c.customer_zip_code_prefix = cz.zip_prefix JOIN z sz ON s.seller_zip_code_prefix = sz.zip_prefix
    WHERE o.order_status = 'delivered'
)
SELECT category, count(*) AS total_orders, round(sum(price), 2)::DOUBLE AS total_sales,
       round(sum(freight_value), 2)::DOUBLE AS total_freight,
       round(avg(secs) / 86400, 2) AS avg_delivery_time_days, round(avg(km), 2) AS avg_distance_km,
       round(sum(freight_value) / count(DISTINCT order_id), 2)::DOUBLE AS avg_freight_per_order
FROM rows GROUP BY category ORDER BY total_sales DESC NULLS LAST, category NULLS LAST
