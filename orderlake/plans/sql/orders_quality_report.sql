-- Orders quality report: NULL keys, surplus order ids and orphan customer ids.
SELECT
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS duplicate_order_id,
  CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_orders) k
        WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = k.customer_id)) AS BIGINT)
    AS orphan_customer_id
FROM shop_orders
