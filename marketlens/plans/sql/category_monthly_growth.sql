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
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM (SELECT DISTINCT ON (product_id) product_id, nullif(trim(product_category_name), '') AS cat FROM products) pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON pr.cat = t.cat
),
m AS (
    SELECT p.category, year(o.purchase_ts) * 12 + month(o.purchase_ts) - 1 AS mi, count(*) AS items,
           sum(i.gross)::DECIMAL(38, 2) AS gross
    FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
    WHERE o.order_status = 'delivered' AND o.purchase_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT cur.category, printf('%04d-%02d', CAST(floor(cur.mi / 12) AS INTEGER), CAST(cur.mi % 12 + 1 AS INTEGER)) AS month,
       cur.items, cur.gross, prev.gross AS prev_year_gross,
       round(100.0 * (cur.gross - prev.gross) / nullif(prev.gross, 0), 2) AS yoy_growth_pct
FROM m cur LEFT JOIN m prev ON cur.category IS NOT DISTINCT FROM prev.category AND prev.mi = cur.mi - 12
ORDER BY cur.category NULLS LAST, month
