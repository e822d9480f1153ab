WITH s AS (
    SELECT i.product_id, date_trunc('week', try_cast(o.order_purchase_timestamp AS TIMESTAMP))::DATE AS week
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i
    JOIN (SELECT DISTINCT ON (order_id) * FROM shop_orders) o USING (order_id)
    WHERE i.product_id IS NOT NULL AND lower(trim(o.order_status)) = 'delivered'
      AND regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_cast(o.order_purchase_timestamp AS TIMESTAMP) IS NOT NULL
),
weeks AS (
    SELECT product_id, unnest(generate_series(min(week), (SELECT max(week) FROM s), INTERVAL 7 DAYS))::DATE AS week
    FROM s GROUP BY product_id
),
d AS (
    SELECT product_id, week, count(s.product_id) AS items
    FROM weeks LEFT JOIN s USING (product_id, week) GROUP BY product_id, week
)
SELECT d.product_id, d.week, d.items,
       sum(d.items) OVER recent AS items_12w, max(d.items) OVER recent AS peak_12w, y.items AS items_year_ago
FROM d LEFT JOIN d y ON y.product_id = d.product_id AND y.week = d.week - 364
WINDOW recent AS (PARTITION BY d.product_id ORDER BY d.week RANGE BETWEEN INTERVAL 77 DAYS PRECEDING AND CURRENT ROW)
