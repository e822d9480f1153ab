WITH 
x AS (SELECT review_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_rows,
             count(DISTINCT review_score) <= 1 AS same_score FROM order_reviews GROUP BY review_id)
SELECT * FROM x WHERE n_orders >= 2 ORDER BY review_id
