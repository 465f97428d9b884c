SELECT *, paid_amount - line_net_amount AS difference
FROM (
    SELECT order_id, order_status,
           (SELECT sum(net) FROM priced_lines l WHERE l.order_id = o.order_id) AS line_net_amount,
           (SELECT sum(amount) FROM stg_payments p
            WHERE p.order_id = o.order_id AND payment_status IN ('Paid', 'Pending')) AS paid_amount
    FROM stg_orders o
)
