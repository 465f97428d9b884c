SELECT product_id, warehouse, sum(if(movement_type = 'IN', quantity, 0))::BIGINT AS qty_in,
       sum(if(movement_type = 'OUT', quantity, 0))::BIGINT AS qty_out, qty_in - qty_out AS on_hand,
       max(movement_date) AS last_movement_date
FROM stg_movements SEMI JOIN stg_products USING (product_id)
WHERE movement_type IN ('IN', 'OUT') AND quantity > 0 AND year(movement_date) BETWEEN 2024 AND 2026
GROUP BY product_id, warehouse
