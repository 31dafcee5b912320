-- Silver customers: one row per customer id with standardized city and state.
WITH s AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
                  nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '') AS customer_city,
                  nullif(upper(trim(customer_state)), '') AS customer_state
           FROM shop_customers)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST,
                               customer_zip_code_prefix NULLS LAST, customer_state NULLS LAST) AS rn FROM s)
WHERE rn = 1
