SELECT CASE WHEN order_id IS NULL THEN 'MISSING_KEY'
            WHEN ifnull(year(order_date), 0) NOT BETWEEN 2024 AND 2026 THEN 'INVALID_DATE'
            WHEN customer_key IS NULL THEN 'ORPHAN_CUSTOMER'
            WHEN channel IS NULL THEN 'MISSING_CHANNEL'
            WHEN ifnull(order_status, '') NOT IN ('Completed', 'Returned', 'Cancelled', 'Shipped') THEN 'INVALID_STATUS'
       END AS reason_code,
       o.*, (SELECT count(*) FROM stg_lines l WHERE l.order_id = o.order_id) AS line_count
FROM shop_orders o LEFT JOIN customer_dim USING (customer_id)
WHERE reason_code IS NOT NULL
