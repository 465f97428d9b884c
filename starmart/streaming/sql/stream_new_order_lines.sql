SELECT DISTINCT * EXCLUDE (batch_no)
FROM order_items_batch ANTI JOIN stg_lines USING (order_item_id)
WHERE order_item_id IS NOT NULL
