-- Orders whose order_id is NULL.
SELECT CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id FROM shop_orders
