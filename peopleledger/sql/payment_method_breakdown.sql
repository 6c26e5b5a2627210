SELECT payment_method, CAST(sum(payment_amount) AS DECIMAL(24,2)) AS amount, count(*) AS payment_count
FROM stg_payments GROUP BY payment_method
