WITH counts(target_table, source_rows, staged_rows, used_rows, loaded_rows) AS (
    SELECT 'fact_sales', count(*), count(order_item_id),
           (SELECT count(*) FROM stg_lines SEMI JOIN sales USING (order_id, product_id, quantity, unit_price)),
           (SELECT count(*) FROM sales)
    FROM order_items
    UNION ALL SELECT 'fact_stock', count(*), count(movement_id),
           (SELECT count(*) FROM stg_movements SEMI JOIN stock USING (product_id, movement_date)
            WHERE movement_type IN ('IN', 'OUT') AND quantity > 0),
           (SELECT count(*) FROM stock)
    FROM stock_movements
    UNION ALL SELECT 'dim_customer', count(*), count(customer_id),
           count(DISTINCT customer_id) FILTER (customer_name IS NOT NULL), (SELECT count(*) FROM customer_dim)
    FROM shop_customers
)
SELECT target_table, source_rows, source_rows - staged_rows AS technical_rejects,
       staged_rows - used_rows AS business_rejects, loaded_rows, loaded_rows - used_rows AS surplus_rows,
       loaded_rows = used_rows AS balanced
FROM counts
