-- Word frequencies of review comments per score, folding case and accents.
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_message FROM order_reviews
           WHERE review_comment_message IS NOT NULL),
w AS (SELECT review_id, order_id, review_score,
             unnest(regexp_extract_all(lower(strip_accents(review_comment_message)), '\p{L}+')) AS word FROM r),
pr AS (SELECT review_id, order_id, review_score, word, count(*) AS n FROM w GROUP BY ALL)
SELECT review_score, word, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS reviews
FROM pr GROUP BY review_score, word
