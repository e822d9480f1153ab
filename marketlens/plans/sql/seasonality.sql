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
totals AS (
    SELECT year(o.purchase_ts) AS y, month(o.purchase_ts) AS m, sum(i.gross) AS total
    FROM i JOIN o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND o.purchase_ts IS NOT NULL
    GROUP BY 1, 2
),
cents AS (SELECT m, CAST(100 * sum(total) AS HUGEINT) AS c, count(total) AS n FROM totals GROUP BY m),
overall AS (SELECT sum(c)::HUGEINT AS all_c, sum(n)::HUGEINT AS all_n FROM cents)
SELECT CAST(m AS INTEGER) AS month, n AS years, (2 * c + n) // (2 * n) / 100.0 AS mean_month_gross,
       (20000 * c * all_n + n * all_c) // (2 * n * all_c) / 10000.0 AS seasonal_index
FROM cents, overall ORDER BY m
