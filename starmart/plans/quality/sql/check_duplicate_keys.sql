WITH ids(id_column, key_value) AS (
    SELECT 'customers.customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'orders.order_id', order_id FROM stg_orders
    UNION ALL SELECT 'order_items.order_item_id', order_item_id FROM stg_lines
    UNION ALL SELECT 'payments.payment_id', payment_id FROM stg_payments
)
SELECT id_column || ' duplicate' AS check_name, key_value, count(*) AS issue_count
FROM ids
GROUP BY ALL
HAVING issue_count > 1
