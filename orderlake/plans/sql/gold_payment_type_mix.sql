-- Per payment type: payments, orders, exact value, mean installments, share of all value.
WITH p AS (SELECT DISTINCT order_id, payment_sequential, lower(trim(payment_type)) AS payment_type,
                  payment_installments, payment_value
           FROM (SELECT DISTINCT * FROM order_payments)
           WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)),
g AS (SELECT payment_type, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS total_value,
             avg(payment_installments) AS avg_installments
      FROM p GROUP BY 1)
SELECT *, CASE WHEN sum(total_value) OVER () = 0 THEN NULL
               ELSE CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) END AS share_of_value
FROM g
