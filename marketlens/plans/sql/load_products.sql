WITH t AS (
    SELECT trim(product_id) AS product_id, nullif(trim(product_category_name), '') AS product_category_name,
           CASE WHEN regexp_full_match(trim(product_name_length), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_name_length), '^(\d+)', 1) AS INTEGER) END AS product_name_length,
           CASE WHEN regexp_full_match(trim(product_description_length), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_description_length), '^(\d+)', 1) AS INTEGER) END AS product_description_length,
           CASE WHEN regexp_full_match(trim(product_photos_qty), '\d+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_photos_qty), '^(\d+)', 1) AS INTEGER) END AS product_photos_qty,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           (product_id IS NULL OR trim(product_id) = '' OR (NOT (product_name_length IS NULL OR trim(product_name_length) = '' OR trim(product_name_length) = '\N') AND NOT regexp_full_match(trim(product_name_length), '\d+(\.0+)?')) OR (NOT (product_description_length IS NULL OR trim(product_description_length) = '' OR trim(product_description_length) = '\N') AND NOT regexp_full_match(trim(product_description_length), '\d+(\.0+)?')) OR (NOT (product_photos_qty IS NULL OR trim(product_photos_qty) = '' OR trim(product_photos_qty) = '\N') AND NOT regexp_full_match(trim(product_photos_qty), '\d+(\.0+)?'))) AS rejected
    FROM products
),
versions AS (SELECT DISTINCT * EXCLUDE (rejected) FROM t WHERE NOT rejected),
single AS (SELECT product_id FROM versions GROUP BY product_id HAVING count(*) = 1)
SELECT v.* FROM versions v JOIN single s ON v.product_id = s.product_id ORDER BY v.product_id
