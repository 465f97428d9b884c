SELECT 'duplicate_customers' AS check_name, count(DISTINCT customer_id) AS issue_count
FROM (FROM stg_customers QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
UNION ALL SELECT 'orphan_orders', count(*) FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
UNION ALL SELECT 'invalid_order_items', count(*) FILTER (quantity <= 0 OR unit_price < 0) FROM stg_lines
