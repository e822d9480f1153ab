SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       nullif(trim(geolocation_city), '') AS geolocation_city, nullif(trim(geolocation_state), '') AS geolocation_state
FROM geolocation
WHERE NOT (geolocation_zip_code_prefix IS NULL OR coalesce(geolocation_lat NOT BETWEEN -90 AND 90, FALSE)
           OR coalesce(geolocation_lng NOT BETWEEN -180 AND 180, FALSE))
ORDER BY 1, 2, 3
