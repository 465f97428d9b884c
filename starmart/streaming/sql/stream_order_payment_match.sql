SELECT o.order_id, order_date, payment_id, amount, (payment_date - order_date)::INT AS days_to_pay
FROM orders_batch o
LEFT JOIN (FROM payments_batch WHERE payment_id IS NOT NULL AND payment_status IN ('Paid', 'Pending')) p
    ON p.order_id = o.order_id AND payment_date BETWEEN order_date AND order_date + 30
WHERE o.order_id IS NOT NULL AND order_date IS NOT NULL
