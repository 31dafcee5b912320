-- Current address per person: the last version wins and a delete removes the person.
WITH f AS (SELECT customer_id, min(order_purchase_timestamp) AS t FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
v AS (SELECT c.customer_unique_id, f.t, 0 AS kind, CAST(NULL AS BIGINT) AS seq, 'U' AS op,
             c.customer_zip_code_prefix, c.customer_city, c.customer_state
      FROM shop_customers c JOIN f USING (customer_id)
      UNION ALL
      SELECT customer_unique_id, changed_at, 1, change_id, upper(trim(op)), customer_zip_code_prefix, customer_city, customer_state
      FROM (SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1)
      WHERE upper(trim(op)) IN ('U', 'D')),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY customer_unique_id
        ORDER BY t DESC, kind DESC, seq DESC NULLS LAST, customer_zip_code_prefix DESC NULLS FIRST,
                 customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) = 1)
SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, t AS updated_at FROM l WHERE op <> 'D'
