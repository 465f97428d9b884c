WITH judged AS (
    SELECT batch_no, order_item_id IS NULL AS keyless,
           NOT EXISTS (FROM stg_products p WHERE p.product_id = l.product_id) AS orphan,
           quantity <= 0 OR unit_price < 0 OR discount_amount < 0 AS invalid
    FROM order_items_batch l
)
SELECT batch_no, count(*) AS checked_rows, count(*) FILTER (keyless) AS missing_key_rows,
       count(*) FILTER (orphan) AS orphan_product_rows, count(*) FILTER (invalid) AS invalid_value_rows,
       count(*) FILTER (keyless OR orphan OR invalid) / count(*) AS anomaly_rate
FROM judged
GROUP BY batch_no
