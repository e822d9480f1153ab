WITH v AS (SELECT DISTINCT * FROM visits WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL),
gaps AS (
    SELECT *, coalesce(viewed_at - lag(viewed_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, view_id)
),
s AS (
    SELECT *, max(CASE WHEN starts THEN viewed_at END) OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS session_start
    FROM gaps
),
offers AS (
    SELECT visitor_id, session_start, product_id, freight_quote, shown_price
    FROM s WHERE product_id IS NOT NULL AND freight_quote IS NOT NULL AND shown_price > 0
    QUALIFY row_number() OVER (PARTITION BY visitor_id, session_start, product_id ORDER BY viewed_at DESC, view_id DESC) = 1
),
bought AS (
    SELECT DISTINCT visitor_id, session_start, i.product_id FROM s JOIN order_items i ON i.order_id = s.order_id
),
judged AS (
    SELECT o.*, b.visitor_id IS NOT NULL AS bought,
           CASE WHEN freight_quote < shown_price * 0.10 THEN '0' WHEN freight_quote < shown_price * 0.25 THEN '0.1'
                WHEN freight_quote < shown_price * 0.50 THEN '0.25' ELSE '0.5' END AS band
    FROM offers o LEFT JOIN bought b
      ON b.visitor_id = o.visitor_id AND b.session_start = o.session_start AND b.product_id = o.product_id
)
SELECT band, count(*) AS offers, count(*) FILTER (WHERE bought) AS bought,
       (20000 * count(*) FILTER (WHERE bought) + count(*)) // (2 * count(*)) / 100.0 AS conversion_pct,
       (CAST(200 * sum(freight_quote) AS HUGEINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_freight_quote
FROM judged GROUP BY band ORDER BY band
