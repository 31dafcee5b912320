-- Rows failing each silver validation rule per source.
WITH o AS (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL),
so AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY filled DESC, rnk DESC, order_status NULLS LAST,
                customer_id NULLS LAST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
                order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
                order_estimated_delivery_date NULLS FIRST) AS rn
         FROM (SELECT order_id, customer_id, nullif(lower(trim(order_status)), '') AS order_status, order_purchase_timestamp,
                      order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                      order_estimated_delivery_date,
                      (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
                      + (order_delivered_carrier_date IS NOT NULL)::INT + (order_delivered_customer_date IS NOT NULL)::INT
                      + (order_estimated_delivery_date IS NOT NULL)::INT AS filled,
                      CASE WHEN nullif(lower(trim(order_status)), '') IS NULL THEN -1
                           WHEN lower(trim(order_status)) = 'created' THEN 1 WHEN lower(trim(order_status)) = 'approved' THEN 2
                           WHEN lower(trim(order_status)) = 'invoiced' THEN 3 WHEN lower(trim(order_status)) = 'processing' THEN 4
                           WHEN lower(trim(order_status)) = 'shipped' THEN 5 WHEN lower(trim(order_status)) = 'delivered' THEN 6
                           WHEN lower(trim(order_status)) IN ('canceled', 'unavailable') THEN 7 ELSE 0 END AS rnk
               FROM shop_orders WHERE order_id IS NOT NULL))
       WHERE rn = 1
       UNION ALL
       SELECT order_id, customer_id, nullif(lower(trim(order_status)), ''), order_purchase_timestamp, order_approved_at,
              order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, 0, 0
       FROM shop_orders WHERE order_id IS NULL),
orule AS (SELECT 'shop_orders' AS source, unnest([
            CASE WHEN order_id IS NULL THEN 'null_order_id' END,
            CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
            CASE WHEN NOT coalesce(order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered',
                                                   'canceled', 'unavailable'), false) THEN 'unknown_status' END,
            CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
            CASE WHEN order_delivered_carrier_date < order_purchase_timestamp THEN 'carrier_before_purchase' END,
            CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END]) AS rule
          FROM so),
li AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY price DESC NULLS LAST,
                product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, freight_value NULLS LAST) AS rn
         FROM (SELECT DISTINCT * FROM order_items)) WHERE rn = 1),
irule AS (SELECT 'order_items' AS source, unnest([
            CASE WHEN product_id IS NULL THEN 'null_product' END,
            CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
            CASE WHEN order_id NOT IN (SELECT order_id FROM o) THEN 'unknown_order' END,
            CASE WHEN price <= 0 THEN 'non_positive_price' END,
            CASE WHEN freight_value < 0 THEN 'negative_freight' END]) AS rule
          FROM li),
pa AS (SELECT DISTINCT order_id, payment_sequential, lower(trim(payment_type)) AS payment_type, payment_installments, payment_value
       FROM (SELECT DISTINCT * FROM order_payments)),
prule AS (SELECT 'order_payments' AS source, unnest([
            CASE WHEN order_id NOT IN (SELECT order_id FROM o) THEN 'unknown_order' END,
            CASE WHEN NOT coalesce(payment_type IN ('credit_card', 'boleto', 'debit_card', 'voucher'), false) THEN 'undefined_type' END,
            CASE WHEN payment_value < 0 THEN 'negative_value' END,
            CASE WHEN payment_installments < 1 THEN 'bad_installments' END]) AS rule
          FROM pa),
re AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp,
              review_comment_title, review_comment_message FROM order_reviews),
rrule AS (SELECT 'order_reviews' AS source, unnest([
            CASE WHEN order_id NOT IN (SELECT order_id FROM o) THEN 'unknown_order' END,
            CASE WHEN NOT coalesce(review_score BETWEEN 1 AND 5, false) THEN 'bad_score' END,
            CASE WHEN review_answer_timestamp < review_creation_date THEN 'answer_before_creation' END]) AS rule
          FROM re),
n AS (SELECT 'shop_orders' AS source, count(*) AS checked_rows FROM so
      UNION ALL SELECT 'order_items', count(*) FROM li
      UNION ALL SELECT 'order_payments', count(*) FROM pa
      UNION ALL SELECT 'order_reviews', count(*) FROM re),
f AS (SELECT source, rule, count(*) AS failed_rows
      FROM (SELECT * FROM orule UNION ALL SELECT * FROM irule UNION ALL SELECT * FROM prule UNION ALL SELECT * FROM rrule)
      WHERE rule IS NOT NULL GROUP BY ALL),
r(source, rule) AS (VALUES
      ('shop_orders', 'null_order_id'), ('shop_orders', 'null_customer_id'), ('shop_orders', 'unknown_status'),
      ('shop_orders', 'approved_before_purchase'), ('shop_orders', 'carrier_before_purchase'),
      ('shop_orders', 'delivered_before_purchase'), ('order_items', 'null_product'), ('order_items', 'unknown_product'),
      ('order_items', 'unknown_order'), ('order_items', 'non_positive_price'), ('order_items', 'negative_freight'),
      ('order_payments', 'unknown_order'), ('order_payments', 'undefined_type'), ('order_payments', 'negative_value'),
      ('order_payments', 'bad_installments'), ('order_reviews', 'unknown_order'), ('order_reviews', 'bad_score'),
      ('order_reviews', 'answer_before_creation'))
SELECT r.source, r.rule, CAST(n.checked_rows AS BIGINT) AS checked_rows,
       CAST(coalesce(f.failed_rows, 0) AS BIGINT) AS failed_rows,
       coalesce(f.failed_rows, 0) / n.checked_rows::DOUBLE AS share
FROM r JOIN n USING (source) LEFT JOIN f USING (source, rule)
