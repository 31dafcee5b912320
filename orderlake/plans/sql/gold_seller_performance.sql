-- Per seller: orders, lines, revenue, freight, delivered and late orders, mean review score.
WITH o AS (SELECT order_id, max(order_delivered_customer_date) AS delivered_at,
                  max(order_estimated_delivery_date) AS estimate
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) GROUP BY order_id),
so AS (SELECT seller_id, order_id, count(*) AS items, sum(CAST(price AS DECIMAL(12,2))) AS revenue,
              sum(CAST(freight_value AS DECIMAL(12,2))) AS freight FROM l GROUP BY 1, 2),
st AS (SELECT seller_id, min(upper(trim(seller_state))) AS seller_state FROM sellers GROUP BY 1)
SELECT so.seller_id, st.seller_state, CAST(count(*) AS BIGINT) AS orders, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(freight) AS DECIMAL(18,2)) AS freight,
       CAST(count(*) FILTER (WHERE o.delivered_at IS NOT NULL) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE o.delivered_at IS NOT NULL AND CAST(timezone('UTC', o.delivered_at) AS DATE)
                                   > CAST(timezone('UTC', o.estimate) AS DATE)) AS BIGINT) AS late_orders,
       CAST(sum(r.s) AS DOUBLE) / nullif(sum(r.n), 0) AS avg_review_score
FROM so JOIN o USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN st USING (seller_id)
GROUP BY so.seller_id, st.seller_state
