SELECT payment_method, payment_status, count(*) AS payments_count, sum(amount) AS total_amount
FROM stg_payments
GROUP BY ALL
