-- Daily sales mart over distinct lines of known orders, dated by first purchase (UTC).
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o))
SELECT CAST(timezone('UTC', o.purchase) AS DATE) AS sales_date,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(CAST(l.freight_value AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS freight
FROM l JOIN o USING (order_id) GROUP BY 1
