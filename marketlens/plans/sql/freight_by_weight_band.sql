WITH i AS (SELECT DISTINCT *, price + freight_value AS gross FROM order_items),
rows AS (
    SELECT i.price, i.freight_value,
           CASE WHEN pr.product_weight_g < 250 THEN '0-249' WHEN pr.product_weight_g < 1000 THEN '250-999'
                WHEN pr.product_weight_g < 5000 THEN '1000-4999' ELSE '5000+' END AS band
    FROM i JOIN products pr ON i.product_id = pr.product_id
    WHERE pr.product_weight_g IS NOT NULL
)
SELECT band, count(*) AS items, round(avg(freight_value), 2)::DOUBLE AS avg_freight,
       round(avg(price), 2)::DOUBLE AS avg_price,
       round(100.0 * sum(freight_value) FILTER (WHERE price IS NOT NULL AND freight_value IS NOT NULL)
             / nullif(sum(price) FILTER (WHERE price IS NOT NULL AND freight_value IS NOT NULL), 0), 2) AS freight_to_price_pct
FROM rows GROUP BY band ORDER BY min(CASE band WHEN '0-249' THEN 0 WHEN '250-999' THEN 1 WHEN '1000-4999' THEN 2 ELSE 3 END)
