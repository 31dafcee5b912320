-- Revenue and orders rolled up from customer city to state to grand total.
WITH o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
t AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2))) AS revenue FROM l GROUP BY 1),
c AS (SELECT customer_id, min(upper(trim(customer_state))) AS state,
             min(nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '')) AS city
      FROM shop_customers GROUP BY 1),
j AS (SELECT t.order_id, t.revenue, coalesce(c.state, 'unknown') AS state, coalesce(c.city, 'unknown') AS city
      FROM t JOIN o USING (order_id) LEFT JOIN c ON c.customer_id = o.customer_id)
SELECT CASE WHEN grouping(state, city) = 0 THEN 'city' WHEN grouping(state, city) = 1 THEN 'state' ELSE 'total' END AS level,
       state, city, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM j GROUP BY ROLLUP (state, city)
