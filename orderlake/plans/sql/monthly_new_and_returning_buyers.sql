-- Buying persons per month, split into first-time and returning buyers.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(customer_id) AS customer_id
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
po AS (SELECT o.order_id, c.person, CAST(date_trunc('month', CAST(timezone('UTC', o.purchase) AS DATE)) AS DATE) AS month
       FROM o JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers GROUP BY 1) c
         ON c.customer_id = o.customer_id WHERE c.person IS NOT NULL),
f AS (SELECT person, min(month) AS first_month FROM po GROUP BY 1)
SELECT month, CAST(count(DISTINCT person) AS BIGINT) AS buyers,
       CAST(count(DISTINCT person) FILTER (WHERE month = first_month) AS BIGINT) AS new_buyers,
       CAST(count(DISTINCT person) - count(DISTINCT person) FILTER (WHERE month = first_month) AS BIGINT) AS returning_buyers,
       CAST(count(*) AS BIGINT) AS orders
FROM po JOIN f USING (person) GROUP BY month
