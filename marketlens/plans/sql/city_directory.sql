WITH places AS (
    SELECT customer_state AS state, customer_city AS spelling FROM customers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
),
uses AS (
    SELECT upper(trim(state)) AS state, spelling, count(*) AS uses, trim(spelling) AS tidy,
           strip_accents(lower(regexp_replace(trim(spelling), '\s+', ' ', 'g'))) AS same
    FROM places WHERE trim(state) <> '' AND trim(spelling) <> '' GROUP BY ALL
),
votes AS (SELECT state, same, tidy, sum(uses) AS votes FROM uses GROUP BY ALL),
agreed AS (
    SELECT state, same, tidy AS city FROM votes
    QUALIFY row_number() OVER (PARTITION BY state, same ORDER BY votes DESC, tidy) = 1
)
SELECT state, spelling, uses, city FROM uses JOIN agreed USING (state, same)
