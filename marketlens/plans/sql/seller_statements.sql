WITH i AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items
),
o AS (
    SELECT DISTINCT ON (order_id) order_id, lower(trim(order_status)) AS status,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS delivered
    FROM shop_orders
),
booked AS (
    SELECT i.seller_id, strftime(o.delivered, '%Y-%m') AS month, 1 AS sold, i.price, i.freight_value, 0 AS refund_value
    FROM i JOIN o USING (order_id) WHERE o.status = 'delivered' AND o.delivered IS NOT NULL
    UNION ALL
    SELECT i.seller_id, strftime(r.refunded_at, '%Y-%m'), 0, 0, 0, r.refund_value
    FROM (SELECT DISTINCT ON (refund_id) * FROM refunds) r JOIN i USING (order_id, order_item_id)
    WHERE r.refunded_at IS NOT NULL
),
months AS (
    SELECT seller_id, month, sum(sold) AS items_sold, coalesce(sum(price), 0) AS sales,
           coalesce(sum(freight_value), 0) AS freight, coalesce(sum(refund_value), 0) AS refunded
    FROM booked WHERE seller_id IS NOT NULL GROUP BY ALL
),
called AS (
    SELECT DISTINCT ON (owner_id) owner_id, trim(regexp_replace(display_name, '\s+', ' ', 'g')) AS name
    FROM names JOIN sellers ON seller_id = owner_id
    WHERE owner_kind = 'seller' AND regexp_matches(display_name, '\S')
    ORDER BY owner_id, recorded_at DESC NULLS LAST, name_id DESC
)
SELECT m.seller_id, m.month, coalesce(c.name, m.seller_id) AS seller_name, m.items_sold::BIGINT AS items_sold,
       m.sales::DECIMAL(38,2) AS sales, m.freight::DECIMAL(38,2) AS freight, m.refunded::DECIMAL(38,2) AS refunded,
       (m.sales + m.freight - m.refunded)::DECIMAL(38,2) AS net,
       sum(m.sales + m.freight - m.refunded) OVER (PARTITION BY m.seller_id ORDER BY m.month)::DECIMAL(38,2) AS balance
FROM months m LEFT JOIN called c ON c.owner_id = m.seller_id
