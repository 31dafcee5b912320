-- Orders per purchase month and final standardized status.
WITH s AS (SELECT order_id, nullif(lower(trim(order_status)), '') AS status FROM shop_orders WHERE order_id IS NOT NULL),
r AS (SELECT order_id, status,
             CASE WHEN status IS NULL THEN -1 WHEN status = 'created' THEN 1 WHEN status = 'approved' THEN 2
                  WHEN status = 'invoiced' THEN 3 WHEN status = 'processing' THEN 4 WHEN status = 'shipped' THEN 5
                  WHEN status = 'delivered' THEN 6 WHEN status IN ('canceled', 'unavailable') THEN 7 ELSE 0 END AS rnk
      FROM s),
f AS (SELECT order_id, status FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rnk DESC, status ASC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
m AS (SELECT order_id, CAST(date_trunc('month', CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE)) AS DATE) AS month
      FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
c AS (SELECT month, status, count(*) AS orders FROM f JOIN m USING (order_id) GROUP BY 1, 2)
SELECT month, status, CAST(orders AS BIGINT) AS orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY month) AS share
FROM c
