WITH 
it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS g, true AS present FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY order_id),
pt AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS v, true AS present FROM order_payments GROUP BY order_id),
j AS (SELECT coalesce(it.order_id, pt.order_id) AS order_id, CAST(coalesce(it.g, 0) AS DECIMAL(38,2)) AS items_gross,
             CAST(coalesce(pt.v, 0) AS DECIMAL(38,2)) AS paid_value, coalesce(it.present, false) AS has_items,
             coalesce(pt.present, false) AS has_payments
      FROM it FULL JOIN pt ON it.order_id IS NOT DISTINCT FROM pt.order_id)
SELECT order_id, items_gross, paid_value, CAST(paid_value - items_gross AS DECIMAL(38,2)) AS difference, has_items, has_payments
FROM j WHERE paid_value <> items_gross ORDER BY order_id
