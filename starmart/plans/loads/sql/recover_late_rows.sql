-- A dated row whose id is not staged in the end can only have been turned away as late.
WITH late_orders AS (
    FROM orders_batch ANTI JOIN final_orders USING (order_id)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id)
),
late_payments AS (
    FROM payments_batch ANTI JOIN final_staging ON table_name = 'payments' AND record_id = payment_id
    WHERE payment_id IS NOT NULL AND payment_date IS NOT NULL
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY payment_id)
),
late_sales AS (
    SELECT order_id, count(*) AS sales, sum(quantity * l.unit_price::DECIMAL(20, 2) - discount_amount) AS net
    FROM final_lines l JOIN late_orders USING (order_id) JOIN product_dim USING (product_id) JOIN channel_dim USING (channel)
    WHERE quantity > 0 AND l.unit_price >= 0 AND year(order_date) BETWEEN 2024 AND 2026 AND channel != ''
      AND order_status IN ('Completed', 'Returned', 'Cancelled', 'Shipped')
      AND customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_name != '')
    GROUP BY order_id
)
SELECT 'orders' AS table_name, order_id AS record_id, batch_no, count(*) AS rows_added, ifnull(sales, 0) AS sales_added,
       net AS amount
FROM late_orders LEFT JOIN late_sales USING (order_id) GROUP BY ALL
UNION ALL
SELECT 'payments', payment_id, batch_no, count(*), NULL, sum(amount) FROM late_payments GROUP BY ALL
