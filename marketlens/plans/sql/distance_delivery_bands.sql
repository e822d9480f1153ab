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
z AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
           count(*) AS n_samples
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
),
far AS (
    SELECT i.order_id,
           max(111.32 * sqrt(power(cz.lat - sz.lat, 2) + power(cos(radians((cz.lat + sz.lat) / 2)) * (cz.lng - sz.lng), 2))) AS km
    FROM i JOIN o ON i.order_id = o.order_id
    JOIN c ON o.customer_id = c.customer_id JOIN sellers s ON i.seller_id = s.seller_id
    JOIN z cz ON c.customer_zip_code_prefix = cz.zip_prefix JOIN z sz ON s.seller_zip_code_prefix = sz.zip_prefix
    GROUP BY i.order_id
),
rows AS (
    SELECT far.km, epoch(o.delivered_ts) - epoch(o.purchase_ts) AS secs,
           o.delivered_ts::DATE > o.estimated_ts::DATE AS late,
           CASE WHEN far.km < 50 THEN 0 WHEN far.km < 200 THEN 50 WHEN far.km < 500 THEN 200
                WHEN far.km < 1000 THEN 500 WHEN far.km < 2000 THEN 1000 ELSE 2000 END AS lo
    FROM far JOIN o ON far.order_id = o.order_id
    WHERE o.order_status = 'delivered'
)
SELECT CASE lo WHEN 0 THEN '0-50' WHEN 50 THEN '50-200' WHEN 200 THEN '200-500' WHEN 500 THEN '500-1000'
               WHEN 1000 THEN '1000-2000' ELSE '2000+' END AS distance_band,
       count(*) AS orders, round(avg(km), 2) AS avg_distance_km,
       round(avg(secs) / 86400, 2) AS avg_delivery_days,
       count(late) AS judged_orders, count(*) FILTER (WHERE late) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE late) / nullif(count(late), 0), 2) AS late_pct
FROM rows GROUP BY lo ORDER BY lo
