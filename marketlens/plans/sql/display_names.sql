WITH known AS (
    SELECT owner_kind, owner_id, trim(regexp_replace(display_name, '\s+', ' ', 'g')) AS name,
           row_number() OVER (PARTITION BY owner_kind, owner_id ORDER BY recorded_at DESC NULLS LAST, name_id DESC) AS age
    FROM names WHERE regexp_matches(display_name, '\S')
),
owners AS (
    SELECT 'seller' AS owner_kind, seller_id AS owner_id FROM sellers
    UNION ALL
    SELECT DISTINCT 'customer', customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL
)
SELECT o.owner_kind, o.owner_id, coalesce(k.name, o.owner_id) AS display_name, k.name IS NOT NULL AS is_supplied
FROM owners o LEFT JOIN known k ON k.owner_kind = o.owner_kind AND k.owner_id = o.owner_id AND k.age = 1
