WITH o AS (
    SELECT order_id, customer_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS bought_at
    FROM (SELECT DISTINCT * FROM shop_orders)
),
p AS (
    SELECT c.*, o.order_id, o.bought_at FROM o JOIN customers c USING (customer_id)
    WHERE o.bought_at IS NOT NULL AND c.customer_unique_id IS NOT NULL AND c.customer_zip_code_prefix IS NOT NULL
),
marked AS (
    SELECT *, (customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w)::INT AS starts
    FROM p WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought_at, order_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_unique_id ORDER BY bought_at, order_id)::INT AS period FROM marked
)
SELECT customer_unique_id, period, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix,
       trim(nullif(arg_max(coalesce(customer_city, '\N'), (bought_at, order_id)), '\N')) AS customer_city,
       trim(nullif(arg_max(coalesce(customer_state, '\N'), (bought_at, order_id)), '\N')) AS customer_state,
       min(bought_at) AS valid_from,
       lead(min(bought_at)) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, count(*) AS orders
FROM numbered GROUP BY customer_unique_id, period
