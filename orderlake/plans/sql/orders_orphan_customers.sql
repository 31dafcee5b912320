-- Customer ids used by orders with no customer record.
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       min(order_purchase_timestamp) AS first_purchase
FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
