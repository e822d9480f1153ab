WITH v AS (SELECT DISTINCT * FROM visits WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL),
gaps AS (
    SELECT *, coalesce(viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, view_id)
),
s AS (
    SELECT *, max(CASE WHEN starts THEN viewed_at END) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS session_start
    FROM gaps
)
SELECT visitor_id, session_start, max(viewed_at) AS session_end, count(*) AS views, count(DISTINCT product_id) AS products,
       ['home', 'search', 'product', 'cart', 'checkout', 'confirmation'][
           max(nullif(list_position(['home', 'search', 'product', 'cart', 'checkout', 'confirmation'], lower(trim(page))), 0))] AS furthest_page,
       count(DISTINCT order_id) AS orders
FROM s GROUP BY visitor_id, session_start
