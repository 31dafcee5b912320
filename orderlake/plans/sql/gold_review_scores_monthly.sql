-- Review count, mean score and count per score by review creation month.
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date FROM order_reviews)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', review_creation_date) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score,
       CAST(count(*) FILTER (WHERE review_score = 1) AS BIGINT) AS score_1,
       CAST(count(*) FILTER (WHERE review_score = 2) AS BIGINT) AS score_2,
       CAST(count(*) FILTER (WHERE review_score = 3) AS BIGINT) AS score_3,
       CAST(count(*) FILTER (WHERE review_score = 4) AS BIGINT) AS score_4,
       CAST(count(*) FILTER (WHERE review_score = 5) AS BIGINT) AS score_5
FROM r GROUP BY 1
