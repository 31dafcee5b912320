-- Recency, frequency and monetary value per person as of 2018-10-01 UTC, scored 1 to 5.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, min(customer_id) AS customer_id
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
t AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS value FROM l GROUP BY 1),
po AS (SELECT o.order_id, c.person, o.purchase, t.value
       FROM o JOIN t USING (order_id)
       JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers GROUP BY 1) c
         ON c.customer_id = o.customer_id WHERE c.person IS NOT NULL),
p AS (SELECT person AS customer_unique_id,
             CAST(floor((epoch(TIMESTAMPTZ '2018-10-01 00:00:00+00') - epoch(max(purchase))) / 86400.0) AS BIGINT) AS recency_days,
             CAST(count(*) AS BIGINT) AS frequency, CAST(sum(value) AS DECIMAL(18,2)) AS monetary
      FROM po GROUP BY 1),
n AS (SELECT count(*) AS n FROM p)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM p q WHERE q.recency_days > p.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM p q WHERE q.frequency < p.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM p q WHERE q.monetary < p.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM p
