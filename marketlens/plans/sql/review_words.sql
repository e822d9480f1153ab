WITH reviews AS (
WITH t AS (
    SELECT trim(review_id) AS review_id, trim(order_id) AS order_id, review_score,
           -- free text stays byte for byte unless it holds only Unicode White_Space characters
           CASE WHEN regexp_matches(review_comment_title, '[^\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN review_comment_title END AS review_comment_title,
           CASE WHEN regexp_matches(review_comment_message, '[^\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN review_comment_message END AS review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM order_reviews
    WHERE NOT (review_id IS NULL OR trim(review_id) = '' OR coalesce(review_score NOT BETWEEN 1 AND 5, FALSE))
)
SELECT DISTINCT ON (review_id) *
FROM t
ORDER BY review_id, review_answer_timestamp DESC NULLS LAST, order_id ASC NULLS LAST, review_score DESC NULLS LAST,
         review_creation_date DESC NULLS LAST
),
texts AS (
    SELECT review_id, review_score <= 2 AS low, concat_ws(chr(10), review_comment_title, review_comment_message) AS text
    FROM reviews WHERE review_score IS NOT NULL AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)
),
every AS (SELECT count(*)::HUGEINT AS n, count(*) FILTER (WHERE low)::HUGEINT AS n_low FROM texts),
words AS (
    SELECT low, unnest(list_distinct(list_transform(list_filter(regexp_extract_all(text, '\p{L}+'), lambda w: length(w) >= 3), lambda w: lower(w)))) AS word FROM texts
),
counts AS (SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews FROM words GROUP BY word)
SELECT word, reviews, low_reviews, (20000 * low_reviews + reviews) // (2 * reviews) / 100.0 AS low_pct,
       (20000 * low_reviews * n + reviews * n_low) // (2 * reviews * n_low) / 10000.0 AS lift
FROM counts, every
