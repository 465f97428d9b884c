WITH billed AS (
    SELECT order_id, customer_id, DATE '2026-08-31' - order_date AS age FROM stg_orders
    WHERE order_status IN ('Completed', 'Shipped') AND age >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, customer_id) = 1
),
balances AS (
    SELECT *, (SELECT ifnull(sum(net), 0) FROM priced_lines l WHERE l.order_id = b.order_id)
            - (SELECT ifnull(sum(amount), 0) FROM stg_payments p
               WHERE p.order_id = b.order_id AND payment_status = 'Paid' AND payment_date <= DATE '2026-08-31') AS balance
    FROM billed b
)
SELECT customer_id, count(*) AS open_orders, sum(if(age < 31, balance, 0)) AS due_0_30,
       sum(if(age > 30 AND age < 61, balance, 0)) AS due_31_60, sum(if(age > 60 AND age < 91, balance, 0)) AS due_61_90,
       sum(if(age > 90, balance, 0)) AS due_over_90
FROM balances
WHERE balance > 0
GROUP BY ALL
