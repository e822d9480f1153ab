WITH x AS (
    SELECT lower(trim(payment_type)) AS payment_type, payment_installments AS n, order_id, payment_value,
           CASE WHEN payment_installments = 0 THEN '0'
                WHEN payment_installments = 1 THEN '1'
                WHEN payment_installments BETWEEN 2 AND 3 THEN '2-3'
                WHEN payment_installments BETWEEN 4 AND 6 THEN '4-6'
                WHEN payment_installments BETWEEN 7 AND 10 THEN '7-10'
                WHEN payment_installments >= 11 THEN '11+' END AS installment_band
    FROM order_payments
)
SELECT payment_type, installment_band, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_value, round(avg(payment_value), 2)::DOUBLE AS avg_payment_value
FROM x GROUP BY payment_type, installment_band ORDER BY payment_type NULLS LAST, min(n) NULLS LAST
