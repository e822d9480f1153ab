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
per AS (
    SELECT i.seller_id, sum(i.price)::DECIMAL(38, 2) AS revenue
    FROM i JOIN o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND i.price IS NOT NULL
    GROUP BY i.seller_id
),
ranked AS (
    SELECT seller_id, revenue,
           row_number() OVER (ORDER BY revenue DESC, seller_id NULLS FIRST) AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, seller_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(revenue) OVER () AS total
    FROM per
)
SELECT seller_id, rank, revenue, round(100.0 * running / nullif(total, 0), 4) AS cumulative_share_pct
FROM ranked ORDER BY rank
