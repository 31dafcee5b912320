-- Silver sellers: standardized city and state, postal prefix kept.
SELECT seller_id, seller_zip_code_prefix,
       nullif(trim(regexp_replace(lower(strip_accents(seller_city)), '\s+', ' ', 'g')), '') AS seller_city,
       nullif(upper(trim(seller_state)), '') AS seller_state
FROM sellers
