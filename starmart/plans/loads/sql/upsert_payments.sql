FROM (SELECT *, 0 AS batch_no FROM payments UNION ALL FROM payments_batch)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY batch_no DESC, payment_date DESC NULLS LAST, order_id, payment_method, payment_status, amount) = 1
