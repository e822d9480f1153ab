WITH v AS (SELECT DISTINCT * FROM visits WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL),
gaps AS (
    SELECT *, coalesce(viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, view_id)
),
s AS (
    SELECT *, max(CASE WHEN starts THEN viewed_at END) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS session_start
    FROM gaps
),
p AS (
    SELECT p.product_id, t.product_category_name_english AS category
    FROM products p LEFT JOIN category_translation t ON trim(p.product_category_name) = trim(t.product_category_name)
),
looked AS (
    SELECT DISTINCT visitor_id, session_start, category FROM s LEFT JOIN p USING (product_id) WHERE s.product_id IS NOT NULL
),
bought AS (
    SELECT DISTINCT visitor_id, session_start, category
    FROM s JOIN order_items i ON i.order_id = s.order_id LEFT JOIN p ON p.product_id = i.product_id
)
SELECT l.category, count(*) AS sessions, count(b.visitor_id) AS buying_sessions,
       (20000 * count(b.visitor_id) + count(*)) // (2 * count(*)) / 100.0 AS conversion_pct
FROM looked l LEFT JOIN bought b
  ON b.visitor_id = l.visitor_id AND b.session_start = l.session_start AND b.category IS NOT DISTINCT FROM l.category
GROUP BY l.category ORDER BY l.category
