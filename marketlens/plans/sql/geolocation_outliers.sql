WITH 
g AS (SELECT * FROM geolocation)
SELECT * FROM g WHERE geolocation_lat IS NULL OR geolocation_lng IS NULL
   OR NOT (geolocation_lat BETWEEN -36 AND 6 AND geolocation_lng BETWEEN -76 AND -32)
