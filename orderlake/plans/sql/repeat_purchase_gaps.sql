-- Days between each returning buyer's order and their previous order.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(customer_id) AS customer_id
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
po AS (SELECT o.order_id, c.person, o.purchase
       FROM o JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers GROUP BY 1) c
         ON c.customer_id = o.customer_id WHERE c.person IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY purchase, order_id) AS order_number,
             lag(purchase) OVER (PARTITION BY person ORDER BY purchase, order_id) AS prev
      FROM po)
SELECT person AS customer_unique_id, CAST(order_number AS INTEGER) AS order_number, order_id, purchase,
       (epoch(purchase) - epoch(prev)) / 86400.0 AS gap_days
FROM n WHERE order_number >= 2
