-- Distinct customer ids of orders, NULL as one value, equal to no customer record.
SELECT CAST(count(*) AS BIGINT) AS orphan_customer_id
FROM (SELECT DISTINCT customer_id FROM shop_orders) k
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = k.customer_id)
