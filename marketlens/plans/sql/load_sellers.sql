WITH t AS (
    SELECT trim(seller_id) AS seller_id, seller_zip_code_prefix, CASE WHEN trim(seller_city) = '' OR trim(seller_city) = '\N' THEN NULL ELSE trim(seller_city) END AS seller_city, CASE WHEN trim(seller_state) = '' OR trim(seller_state) = '\N' THEN NULL ELSE trim(seller_state) END AS seller_state,
           (seller_id IS NULL OR trim(seller_id) = '' OR coalesce(length(CASE WHEN trim(seller_city) = '' OR trim(seller_city) = '\N' THEN NULL ELSE trim(seller_city) END) > 50, FALSE) OR coalesce(length(CASE WHEN trim(seller_state) = '' OR trim(seller_state) = '\N' THEN NULL ELSE trim(seller_state) END) > 10, FALSE)) AS rejected
    FROM sellers
),
versions AS (SELECT DISTINCT * EXCLUDE (rejected) FROM t WHERE NOT rejected),
single AS (SELECT seller_id FROM versions GROUP BY ALL HAVING count(*) = 1)
SELECT v.* FROM versions v JOIN single s ON v.seller_id = s.seller_id ORDER BY v.seller_id
