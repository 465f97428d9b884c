SELECT 'customers.email null' AS check_name, count(*) - count(email) AS issue_count FROM stg_customers
UNION ALL SELECT 'orders.customer_id null', count(*) - count(customer_id) FROM stg_orders
UNION ALL SELECT 'order_items.product_id null', count(*) - count(product_id) FROM stg_lines
