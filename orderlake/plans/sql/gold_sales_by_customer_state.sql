-- Sales by customer state ('unknown' without a customer record).
WITH o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
t AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2))) AS revenue, sum(CAST(freight_value AS DECIMAL(12,2))) AS freight
      FROM l GROUP BY 1),
c AS (SELECT customer_id, min(upper(trim(customer_state))) AS state, min(customer_unique_id) AS person
      FROM shop_customers GROUP BY 1)
SELECT coalesce(c.state, 'unknown') AS state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT c.person) AS BIGINT) AS customers,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(freight) AS DECIMAL(18,2)) AS freight,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM t JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id
GROUP BY 1
