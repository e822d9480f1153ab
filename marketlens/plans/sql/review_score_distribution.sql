WITH r AS (
    SELECT DISTINCT ON (review_id) review_id, order_id, review_score
    FROM order_reviews
    ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score DESC NULLS LAST
),
p AS (
    SELECT pr.product_id, t.product_category_name_english AS category
    FROM products pr
    LEFT JOIN (SELECT DISTINCT ON (nullif(trim(product_category_name), '')) nullif(trim(product_category_name), '') AS cat,
                      product_category_name_english FROM category_translation
               WHERE nullif(trim(product_category_name), '') IS NOT NULL) t ON nullif(trim(pr.product_category_name), '') = t.cat
),
oc AS (SELECT DISTINCT i.order_id, p.category FROM order_items i LEFT JOIN p ON i.product_id = p.product_id),
counts AS (
    SELECT oc.category, r.review_score, count(*) AS reviews
    FROM r JOIN oc ON r.order_id = oc.order_id WHERE r.review_score IS NOT NULL
    GROUP BY oc.category, r.review_score
)
SELECT category, review_score, reviews,
       round(100.0 * reviews / sum(reviews) OVER (PARTITION BY category), 2) AS share_pct
FROM counts ORDER BY category NULLS LAST, review_score
