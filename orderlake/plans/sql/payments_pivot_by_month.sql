-- Payment value per purchase month, one column per payment type.
WITH o AS (SELECT order_id, CAST(date_trunc('month', CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE)) AS DATE) AS month
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT DISTINCT * FROM order_payments),
j AS (SELECT month, lower(trim(payment_type)) AS t, CAST(payment_value AS DECIMAL(12,2)) AS v FROM p JOIN o USING (order_id))
SELECT month,
  CAST(coalesce(sum(v) FILTER (WHERE t = 'credit_card'), 0) AS DECIMAL(18,2)) AS credit_card,
  CAST(coalesce(sum(v) FILTER (WHERE t = 'boleto'), 0) AS DECIMAL(18,2)) AS boleto,
  CAST(coalesce(sum(v) FILTER (WHERE t = 'voucher'), 0) AS DECIMAL(18,2)) AS voucher,
  CAST(coalesce(sum(v) FILTER (WHERE t = 'debit_card'), 0) AS DECIMAL(18,2)) AS debit_card,
  CAST(coalesce(sum(v) FILTER (WHERE t NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')), 0) AS DECIMAL(18,2)) AS other,
  CAST(sum(v) AS DECIMAL(18,2)) AS total
FROM j GROUP BY month
