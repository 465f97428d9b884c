SELECT 'orders without customer' AS check_name, order_id AS record_id, customer_id AS foreign_key
FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
UNION ALL SELECT 'order_items without order', order_item_id, order_id
FROM stg_lines ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'order_items without product', order_item_id, product_id
FROM stg_lines ANTI JOIN stg_products USING (product_id)
UNION ALL SELECT 'payments without order', payment_id, order_id
FROM stg_payments ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'stock movements without product', movement_id, product_id
FROM stg_movements ANTI JOIN stg_products USING (product_id)
