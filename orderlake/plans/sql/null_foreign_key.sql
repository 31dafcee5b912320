-- Orders whose customer_id is NULL.
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id FROM shop_orders
