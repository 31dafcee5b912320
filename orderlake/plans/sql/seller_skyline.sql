-- Per category: the sellers that no other beats in price, delivery time and review score.
WITH o AS (SELECT order_id, min(order_purchase_timestamp) AS purchase, max(order_delivered_customer_date) AS delivered_at
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT i.* FROM order_items i JOIN o USING (order_id)),
c AS (SELECT l.*, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM l LEFT JOIN products p USING (product_id) LEFT JOIN category_translation t USING (product_category_name)),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) GROUP BY 1),
p AS (SELECT category, seller_id, sum(CAST(round(price * 100) AS HUGEINT)) AS cents, count(price) AS n FROM c GROUP BY 1, 2),
q AS (SELECT category, seller_id, sum(epoch(delivered_at)::HUGEINT - epoch(purchase)::HUGEINT) AS seconds, count(delivered_at) AS n,
             sum(s)::HUGEINT AS score, sum(r.n)::HUGEINT AS scores
      FROM (SELECT DISTINCT category, seller_id, order_id FROM c) JOIN o USING (order_id) LEFT JOIN r USING (order_id) GROUP BY 1, 2),
m AS (SELECT category, seller_id,
             CAST(sign(cents) * ((2 * abs(cents) + p.n) // (2 * p.n)) AS DECIMAL(18,2)) / 100 AS avg_price,
             CAST(sign(seconds) * ((2 * abs(seconds) + 864 * q.n) // (2 * 864 * q.n)) AS DECIMAL(18,2)) / 100 AS avg_days,
             CAST((200 * score + scores) // (2 * scores) AS DECIMAL(18,2)) / 100 AS avg_score
      FROM p JOIN q USING (category, seller_id) WHERE p.n > 0 AND q.n > 0 AND scores > 0)
SELECT * FROM m a WHERE NOT EXISTS (
    SELECT 1 FROM m b WHERE b.category = a.category AND b.avg_price <= a.avg_price AND b.avg_days <= a.avg_days
                        AND b.avg_score >= a.avg_score
                        AND (b.avg_price < a.avg_price OR b.avg_days < a.avg_days OR b.avg_score > a.avg_score))
