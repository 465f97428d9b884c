SELECT 'products with non-positive active unit_price' AS check_name, product_id AS record_id,
       NULL::BIGINT AS order_id, product_id, unit_price::DECIMAL(12, 2) AS suspect_value
FROM stg_products WHERE active_flag = 1 AND unit_price <= 0
UNION ALL SELECT 'order_items with non-positive quantity', order_item_id, order_id, product_id, quantity
FROM stg_lines WHERE quantity <= 0
UNION ALL SELECT 'order_items with negative discount', order_item_id, order_id, product_id, discount_amount
FROM stg_lines WHERE discount_amount < 0
UNION ALL SELECT 'payments with negative amount', payment_id, order_id, NULL, amount
FROM stg_payments WHERE amount < 0
