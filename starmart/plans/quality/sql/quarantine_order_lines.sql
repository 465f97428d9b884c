-- Every pairing of a line with a row of its order stops at some test; the pairing that gets furthest decides.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS line_no, * FROM order_items),
furthest AS (
    SELECT line_no, max(CASE
        WHEN order_item_id IS NULL THEN 1
        WHEN o.order_id IS NULL THEN 2
        WHEN ifnull(year(order_date), 0) NOT BETWEEN 2024 AND 2026 THEN 3
        WHEN customer_key IS NULL THEN 4
        WHEN (product_id IN (SELECT product_id FROM stg_products)) IS NOT true THEN 5
        WHEN channel IS NULL THEN 6
        WHEN ifnull(order_status, '') NOT IN ('Completed', 'Returned', 'Cancelled', 'Shipped') THEN 7
        WHEN ifnull(quantity, 0) <= 0 THEN 8
        WHEN ifnull(unit_price, -1) < 0 THEN 9
        ELSE 10 END) AS stop
    FROM numbered l LEFT JOIN stg_orders o ON o.order_id = l.order_id LEFT JOIN customer_dim USING (customer_id)
    GROUP BY line_no
)
SELECT ['MISSING_KEY', 'ORPHAN_ORDER', 'INVALID_DATE', 'ORPHAN_CUSTOMER', 'ORPHAN_PRODUCT', 'MISSING_CHANNEL',
        'INVALID_STATUS', 'INVALID_QUANTITY', 'INVALID_PRICE'][stop] AS reason_code, numbered.* EXCLUDE (line_no)
FROM numbered JOIN furthest USING (line_no)
WHERE stop < 10
