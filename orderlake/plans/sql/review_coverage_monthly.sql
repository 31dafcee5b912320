-- Per purchase month: orders, reviewed, multiply reviewed and commented orders.
WITH o AS (SELECT order_id, CAST(date_trunc('month', CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE)) AS DATE) AS month
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, count(DISTINCT review_id) AS ids,
             bool_or(coalesce(regexp_matches(review_comment_message, '[^ \t\r\n]'), false)) AS commented
      FROM order_reviews GROUP BY 1)
SELECT month, CAST(count(*) AS BIGINT) AS orders, CAST(count(r.ids) AS BIGINT) AS reviewed_orders,
       CAST(count(*) FILTER (WHERE r.ids >= 2) AS BIGINT) AS multi_review_orders,
       CAST(count(*) FILTER (WHERE r.commented) AS BIGINT) AS commented_orders
FROM o LEFT JOIN r USING (order_id) GROUP BY month
