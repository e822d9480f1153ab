WITH z AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
           count(*) AS n_samples
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
)
SELECT * FROM z ORDER BY zip_prefix
