-- Daily revenue with running totals of revenue and orders.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
d AS (SELECT CAST(timezone('UTC', o.purchase) AS DATE) AS sales_date, count(DISTINCT l.order_id) AS orders,
             CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue
      FROM l JOIN o USING (order_id) GROUP BY 1)
SELECT sales_date, revenue, CAST(sum(revenue) OVER (ORDER BY sales_date) AS DECIMAL(22,2)) AS cumulative_revenue,
       CAST(sum(orders) OVER (ORDER BY sales_date) AS BIGINT) AS cumulative_orders
FROM d
