-- Silver products: standardized category with English name, weight, volume and photos.
SELECT p.product_id, nullif(lower(trim(p.product_category_name)), '') AS product_category_name,
       t.product_category_name_english, p.product_weight_g,
       CAST(p.product_length_cm AS BIGINT) * p.product_height_cm * p.product_width_cm AS product_volume_cm3,
       p.product_photos_qty
FROM products p LEFT JOIN category_translation t
  ON t.product_category_name = nullif(lower(trim(p.product_category_name)), '')
