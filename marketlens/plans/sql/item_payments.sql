WITH p AS (SELECT order_id, sum(coalesce(payment_value, 0) * 100)::HUGEINT AS cents FROM order_payments GROUP BY order_id),
i AS (
    SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
           (100 * (greatest(coalesce(price, 0), 0) + greatest(coalesce(freight_value, 0), 0)))::HUGEINT AS weight
    FROM order_items
),
t AS (SELECT order_id, sum(weight)::HUGEINT AS total, count(*) AS n FROM i GROUP BY order_id),
s AS (
    SELECT i.*, cents, CASE WHEN total = 0 THEN n ELSE total END::HUGEINT AS parts, cents * CASE WHEN total = 0 THEN 1 ELSE weight END AS exact
    FROM i JOIN t USING (order_id) JOIN p USING (order_id)
),
f AS (SELECT *, (exact % parts + parts) % parts AS lost, (exact - (exact % parts + parts) % parts) // parts AS share FROM s)
SELECT order_id, order_item_id, product_id, seller_id,
       ((share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id)
                           <= cents - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) / 100)::DECIMAL(38, 2) AS paid
FROM f
