WITH 
x AS (SELECT lower(trim(payment_type)) AS payment_type, order_id, payment_value, payment_installments FROM order_payments)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value, round(avg(payment_installments), 2) AS avg_installments,
       round(100.0 * sum(payment_value) / sum(sum(payment_value)) OVER (), 2)::DOUBLE AS share_of_value_pct
FROM x GROUP BY payment_type ORDER BY total_value DESC NULLS LAST
