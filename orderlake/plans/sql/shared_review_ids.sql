-- Review ids attached to several orders and whether their content agrees.
SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, list_sort(list(DISTINCT order_id)) AS order_ids,
       count(DISTINCT (review_score, review_comment_title, review_comment_message, review_creation_date,
                       review_answer_timestamp)) = 1 AS same_content
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2
