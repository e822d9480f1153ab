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
fp AS (
    SELECT c.customer_unique_id, c.customer_state, min(year(o.purchase_ts)) AS cohort_year
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled' AND o.purchase_ts IS NOT NULL
    GROUP BY 1, 2
), cr AS (
    SELECT fp.customer_state, fp.cohort_year, year(o.purchase_ts) AS order_year,
           CAST(sum(i.gross) AS DECIMAL(38,2)) AS total_revenue
    FROM fp JOIN c ON fp.customer_unique_id = c.customer_unique_id JOIN o ON c.customer_id = o.customer_id
    JOIN i ON i.order_id = o.order_id
    WHERE year(o.purchase_ts) >= fp.cohort_year
    GROUP BY 1, 2, 3
)
SELECT customer_state, CAST(cohort_year AS INTEGER) AS cohort_year, CAST(order_year AS INTEGER) AS order_year,
       CAST(order_year - cohort_year AS INTEGER) AS years_since_cohort, total_revenue::DOUBLE AS total_revenue,
       round(100 * total_revenue / nullif(max(CASE WHEN order_year = cohort_year THEN total_revenue END)
             OVER (PARTITION BY customer_state, cohort_year), 0), 2)::DOUBLE AS pct_of_initial_revenue
FROM cr ORDER BY customer_state NULLS FIRST, cohort_year, years_since_cohort
