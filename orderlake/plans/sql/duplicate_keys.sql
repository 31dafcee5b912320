-- Surplus order rows beyond the first per order_id, NULL ids forming one key.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS duplicate_order_id
FROM shop_orders
