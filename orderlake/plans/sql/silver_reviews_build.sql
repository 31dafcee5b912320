-- Silver reviews: distinct rows, comments normalized, valid rows only.
WITH d AS (SELECT DISTINCT review_id, order_id, review_score,
                  nullif(regexp_replace(regexp_replace(review_comment_title, '\r\n?', chr(10), 'g'), '^[ \t\n\f\x0B]+|[ \t\n\f\x0B]+$', '', 'g'), '') AS review_comment_title,
                  nullif(regexp_replace(regexp_replace(review_comment_message, '\r\n?', chr(10), 'g'), '^[ \t\n\f\x0B]+|[ \t\n\f\x0B]+$', '', 'g'), '') AS review_comment_message,
                  review_creation_date, review_answer_timestamp
           FROM (SELECT DISTINCT * FROM order_reviews))
SELECT * FROM d
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  AND coalesce(review_score BETWEEN 1 AND 5, false)
  AND NOT coalesce(review_answer_timestamp < review_creation_date, false)
