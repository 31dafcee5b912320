-- Persons by first purchase month, counted in each later month with an order.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(customer_id) AS customer_id
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
po AS (SELECT DISTINCT c.person, CAST(date_trunc('month', CAST(timezone('UTC', o.purchase) AS DATE)) AS DATE) AS month
       FROM o JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers GROUP BY 1) c
         ON c.customer_id = o.customer_id WHERE c.person IS NOT NULL),
f AS (SELECT person, min(month) AS cohort_month FROM po GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
       CAST((year(po.month) * 12 + month(po.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS months_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM po JOIN f USING (person) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size
