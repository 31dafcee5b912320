-- Money falling due per month: card payments in monthly parts, all others at purchase.
WITH payments AS (
    SELECT DISTINCT order_id, payment_sequential, NULLIF(LOWER(TRIM(payment_type)), '') AS payment_type,
           payment_installments, payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
), valid AS (
    SELECT order_id, payment_type, payment_installments, CAST(payment_value AS DECIMAL(12,2)) AS payment_value
    FROM payments
    WHERE payment_type IN ('credit_card', 'boleto', 'debit_card', 'voucher')
      AND NOT COALESCE(payment_value < 0, FALSE) AND NOT COALESCE(payment_installments < 1, FALSE)
), purchases AS (
    SELECT order_id, DATE_TRUNC('month', MIN(order_purchase_timestamp))::DATE AS month
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
), parts AS (
    SELECT payment_type, month, (payment_value * 100)::BIGINT AS cents,
           IF(payment_type = 'credit_card', payment_installments, 1) AS n,
           UNNEST(IF(payment_type = 'credit_card', RANGE(1, payment_installments + 1), [0])) AS k
    FROM valid JOIN purchases USING (order_id)
)
SELECT (month + TO_MONTHS(k::INT))::DATE AS due_month, payment_type, COUNT(*) AS parts,
       CAST(SUM(IF(k <= 1, cents - (cents // n) * (n - 1), cents // n)::DECIMAL(18,2) / 100) AS DECIMAL(18,2)) AS amount
FROM parts
GROUP BY due_month, payment_type
