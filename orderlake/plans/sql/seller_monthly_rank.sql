-- Sellers ranked by monthly revenue with the previous month's rank.
WITH o AS (SELECT order_id, CAST(date_trunc('month', CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE)) AS DATE) AS month
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
g AS (SELECT month, seller_id, CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN o USING (order_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM g)
SELECT r.month, r.seller_id, r.revenue, r.rank, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.seller_id = r.seller_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = r.month
