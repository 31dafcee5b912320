-- Orders whose raw rows disagree, with statuses seen and the columns that differ.
WITH v AS (SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
                  count(*) AS n
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       list_sort(list(DISTINCT nullif(lower(trim(order_status)), '')) FILTER (WHERE nullif(lower(trim(order_status)), '') IS NOT NULL)) AS statuses,
       list_filter([
         CASE WHEN count(DISTINCT (customer_id,)) > 1 THEN 'customer_id' END,
         CASE WHEN count(DISTINCT (order_status,)) > 1 THEN 'order_status' END,
         CASE WHEN count(DISTINCT (order_purchase_timestamp,)) > 1 THEN 'order_purchase_timestamp' END,
         CASE WHEN count(DISTINCT (order_approved_at,)) > 1 THEN 'order_approved_at' END,
         CASE WHEN count(DISTINCT (order_delivered_carrier_date,)) > 1 THEN 'order_delivered_carrier_date' END,
         CASE WHEN count(DISTINCT (order_delivered_customer_date,)) > 1 THEN 'order_delivered_customer_date' END,
         CASE WHEN count(DISTINCT (order_estimated_delivery_date,)) > 1 THEN 'order_estimated_delivery_date' END],
         lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY order_id HAVING count(*) >= 2
