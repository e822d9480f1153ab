WITH v AS (SELECT DISTINCT * FROM visits WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL),
gaps AS (
    SELECT *, coalesce(viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, view_id)
),
s AS (
    SELECT *, max(CASE WHEN starts THEN viewed_at END) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS session_start,
           list_position(['home', 'search', 'product', 'cart', 'checkout', 'confirmation'], lower(trim(page))) AS step
    FROM gaps
),
looked AS (
    SELECT visitor_id, session_start, product_id, shown_price FROM s WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id, session_start ORDER BY viewed_at DESC, view_id DESC) = 1
),
c AS (
    SELECT visitor_id, session_start, max(viewed_at) AS session_end, CASE max(step) WHEN 4 THEN 'cart' ELSE 'checkout' END AS furthest_page
    FROM s GROUP BY visitor_id, session_start HAVING max(step) IN (4, 5) AND count(order_id) = 0
)
SELECT visitor_id, session_start, session_end, furthest_page, product_id, shown_price
FROM c LEFT JOIN looked USING (visitor_id, session_start)
