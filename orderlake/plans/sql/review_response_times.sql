-- Per review score: reviews, answered reviews, mean and median answer hours.
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM order_reviews),
h AS (SELECT review_score, CASE WHEN x >= 0 THEN x END AS hours
      FROM (SELECT review_score, (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 AS x FROM r))
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, CAST(count(hours) AS BIGINT) AS answered,
       avg(hours) AS avg_hours, median(hours) AS median_hours
FROM h GROUP BY review_score
