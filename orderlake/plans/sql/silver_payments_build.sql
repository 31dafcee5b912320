-- Silver payments: distinct rows, standardized type, valid rows with exact amounts.
WITH d AS (SELECT DISTINCT order_id, payment_sequential, nullif(lower(trim(payment_type)), '') AS payment_type,
                  payment_installments, payment_value
           FROM (SELECT DISTINCT * FROM order_payments))
SELECT order_id, payment_sequential, payment_type, payment_installments, CAST(payment_value AS DECIMAL(12,2)) AS payment_value
FROM d
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  AND payment_type IN ('credit_card', 'boleto', 'debit_card', 'voucher')
  AND NOT coalesce(payment_value < 0, false) AND NOT coalesce(payment_installments < 1, false)
