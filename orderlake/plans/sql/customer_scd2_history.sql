-- Type 2 address history per person with half-open validity intervals.
WITH f AS (SELECT customer_id, min(order_purchase_timestamp) AS t FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
v AS (SELECT c.customer_unique_id AS k, f.t, 0 AS kind, CAST(NULL AS BIGINT) AS seq, 'U' AS op,
             c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
      FROM shop_customers c JOIN f USING (customer_id)
      UNION ALL
      SELECT customer_unique_id, changed_at, 1, change_id, upper(trim(op)), customer_zip_code_prefix, customer_city, customer_state
      FROM (SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1)
      WHERE upper(trim(op)) IN ('U', 'D')),
pt AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY k, t
         ORDER BY kind DESC, seq DESC NULLS LAST, zip DESC NULLS FIRST, city DESC NULLS FIRST, state DESC NULLS FIRST) = 1),
pr AS (SELECT *, lag(op) OVER w AS pop, lag(zip) OVER w AS pzip, lag(city) OVER w AS pcity, lag(state) OVER w AS pstate
       FROM pt WINDOW w AS (PARTITION BY k ORDER BY t)),
e AS (SELECT * FROM pr
      WHERE (op = 'U' AND (coalesce(pop, '') <> 'U' OR zip IS DISTINCT FROM pzip OR city IS DISTINCT FROM pcity
                           OR state IS DISTINCT FROM pstate))
         OR (op = 'D' AND coalesce(pop, '') = 'U')),
n AS (SELECT *, lead(t) OVER (PARTITION BY k ORDER BY t) AS valid_to FROM e)
SELECT k AS customer_unique_id, zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state,
       t AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM n WHERE op = 'U'
