WITH r AS (
    SELECT DISTINCT ON (review_id) *
    FROM order_reviews
    ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id NULLS LAST, review_score DESC NULLS LAST
)
SELECT review_score, count(*) AS reviews, count(review_answer_timestamp) AS answered,
       round(avg(epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600, 2) AS avg_response_hours,
       -- a message counts when it holds a character outside the Unicode White_Space set
       count(*) FILTER (WHERE regexp_matches(review_comment_message,
           '[^\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS with_comment
FROM r GROUP BY review_score ORDER BY review_score NULLS FIRST
