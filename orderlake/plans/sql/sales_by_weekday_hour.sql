-- Orders and revenue by ISO weekday and UTC hour of purchase.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2))) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT CAST(isodow(timezone('UTC', purchase)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', purchase)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN r USING (order_id) GROUP BY 1, 2
