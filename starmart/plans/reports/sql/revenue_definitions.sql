WITH carried AS (
    SELECT order_date, order_status,
           (SELECT ifnull(sum(net), 0) FROM priced_lines l WHERE l.order_id = o.order_id) AS net,
           (SELECT ifnull(sum(amount), 0) FROM stg_payments p
            WHERE p.order_id = o.order_id AND payment_status = 'Paid') AS paid,
           (SELECT ifnull(sum(abs(amount)), 0) FROM stg_payments p
            WHERE p.order_id = o.order_id AND payment_status = 'Refunded') AS refunded
    FROM stg_orders o
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(if(order_status = 'Completed', net, 0)) AS completed_net,
       sum(if(order_status IN ('Completed', 'Shipped'), net, 0)) AS completed_or_shipped_net,
       sum(if(order_status = 'Returned', net, 0)) AS returned_net,
       sum(paid) AS paid_amount, sum(refunded) AS refunded_amount
FROM carried
GROUP BY ALL
