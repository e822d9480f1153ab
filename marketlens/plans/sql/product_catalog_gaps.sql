WITH pr AS (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id),
names AS (SELECT DISTINCT trim(product_category_name) AS cat FROM category_translation WHERE product_category_name IS NOT NULL),
x AS (SELECT pr.*, nullif(trim(pr.product_category_name), '') AS cat FROM pr),
found AS (
    SELECT product_id, 'no_category' AS gap FROM x WHERE cat IS NULL
    UNION ALL SELECT product_id, 'untranslated' FROM x WHERE cat IS NOT NULL AND cat NOT IN (SELECT cat FROM names WHERE cat IS NOT NULL)
    UNION ALL SELECT product_id, 'unreadable_count' FROM x
        WHERE (NOT (product_name_length IS NULL OR trim(product_name_length) = '' OR trim(product_name_length) = '\N') AND NOT regexp_full_match(trim(product_name_length), '\d+(\.0+)?')) OR (NOT (product_description_length IS NULL OR trim(product_description_length) = '' OR trim(product_description_length) = '\N') AND NOT regexp_full_match(trim(product_description_length), '\d+(\.0+)?')) OR (NOT (product_photos_qty IS NULL OR trim(product_photos_qty) = '' OR trim(product_photos_qty) = '\N') AND NOT regexp_full_match(trim(product_photos_qty), '\d+(\.0+)?'))
    UNION ALL SELECT product_id, 'missing_count' FROM x WHERE (product_name_length IS NULL OR trim(product_name_length) = '' OR trim(product_name_length) = '\N') OR (product_description_length IS NULL OR trim(product_description_length) = '' OR trim(product_description_length) = '\N') OR (product_photos_qty IS NULL OR trim(product_photos_qty) = '' OR trim(product_photos_qty) = '\N')
    UNION ALL SELECT product_id, 'missing_dimensions' FROM x
        WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL
    UNION ALL SELECT product_id, 'zero_weight' FROM x WHERE product_weight_g = 0
)
SELECT product_id, gap FROM found ORDER BY product_id, gap
