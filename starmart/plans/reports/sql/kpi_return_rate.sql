WITH outcomes AS (SELECT order_id, order_status = 'Returned' AS returned FROM stg_orders),
bought AS (FROM outcomes JOIN stg_lines USING (order_id) LEFT JOIN stg_products USING (product_id)),
counts(scope, member_id, orders_count, returned_orders) AS (
    SELECT 'all', NULL::BIGINT, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (returned) FROM outcomes
    UNION ALL SELECT 'product', product_id, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (returned)
    FROM bought GROUP BY product_id
    UNION ALL SELECT 'category', category_id, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (returned)
    FROM bought GROUP BY category_id
)
SELECT *, returned_orders / nullif(orders_count, 0) AS return_rate FROM counts
