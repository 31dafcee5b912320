-- Sellers' monthly review volume and mean score with the change from the previous month.
WITH o AS (SELECT order_id, CAST(date_trunc('month', CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE)) AS DATE) AS month
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
so AS (SELECT DISTINCT i.seller_id, i.order_id, o.month FROM order_items i JOIN o USING (order_id)),
r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews),
p AS (SELECT seller_id, month, CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS avg_score
      FROM so JOIN r USING (order_id) GROUP BY 1, 2)
SELECT p.seller_id, p.month, p.reviews, p.avg_score, p.avg_score - q.avg_score AS score_change
FROM p LEFT JOIN p q ON q.seller_id = p.seller_id AND CAST(q.month + INTERVAL 1 MONTH AS DATE) = p.month
