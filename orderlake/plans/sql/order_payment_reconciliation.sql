-- Orders whose payments differ from their lines' price plus freight, or lack either.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
i AS (SELECT order_id, CAST(sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS items_total
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS payments_total
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT o.order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN payments_total IS NULL THEN 'no_payments' WHEN items_total IS NULL THEN 'no_lines' ELSE 'mismatch' END AS issue
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
WHERE items_total IS NULL OR payments_total IS NULL OR items_total <> payments_total
