SELECT trim(order_id) AS order_id, payment_sequential, nullif(lower(trim(payment_type)), '') AS payment_type,
       payment_installments, payment_value
FROM order_payments
WHERE NOT (order_id IS NULL OR trim(order_id) = '' OR coalesce(payment_value < 0, FALSE) OR coalesce(payment_installments < 0, FALSE))
ORDER BY 1, 2
