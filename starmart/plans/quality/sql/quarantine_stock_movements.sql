SELECT CASE WHEN movement_id IS NULL THEN 'MISSING_KEY'
            WHEN ifnull(year(movement_date), 0) NOT BETWEEN 2024 AND 2026 THEN 'INVALID_DATE'
            WHEN NOT has_product THEN 'ORPHAN_PRODUCT'
            WHEN ifnull(movement_type, '') NOT IN ('IN', 'OUT') THEN 'INVALID_TYPE'
            WHEN ifnull(quantity, 0) <= 0 THEN 'INVALID_QUANTITY' END AS reason_code, * EXCLUDE (has_product)
FROM (SELECT *, EXISTS (FROM stg_products p WHERE p.product_id = m.product_id) AS has_product FROM stock_movements m)
WHERE reason_code IS NOT NULL
