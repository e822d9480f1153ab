WITH p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM products pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON nullif(trim(pr.product_category_name), '') = t.cat
),
oc AS (
    SELECT DISTINCT i.order_id, p.category
    FROM order_items i JOIN p ON i.product_id = p.product_id WHERE p.category IS NOT NULL
),
k AS (SELECT order_id, count(*) AS n_cats FROM oc GROUP BY order_id),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE n_cats >= 2) AS m FROM k),
per_cat AS (SELECT category, count(*) AS c FROM oc GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
    FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT pairs.category_a, pairs.category_b, pairs.orders,
       round(100.0 * pairs.orders / totals.m, 4) AS share_pct,
       round(pairs.orders * totals.n / (ca.c * cb.c)::DOUBLE, 4) AS lift
FROM pairs CROSS JOIN totals
JOIN per_cat ca ON pairs.category_a = ca.category JOIN per_cat cb ON pairs.category_b = cb.category
ORDER BY pairs.orders DESC, pairs.category_a, pairs.category_b
