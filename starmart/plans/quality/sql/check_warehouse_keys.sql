WITH holders(check_name, copies) AS (
    SELECT unnest(['dim_product', 'fact_sales', 'fact_stock', 'fact_budget', 'budget_cell']), 0
    UNION ALL SELECT 'dim_product', count(*) FROM product_dim GROUP BY product_id
    UNION ALL SELECT 'fact_sales', count(*) FROM sales GROUP BY order_item_id
    UNION ALL SELECT 'fact_stock', count(*) FROM stock GROUP BY movement_id
    UNION ALL SELECT 'fact_budget', count(*) FROM budget_facts GROUP BY budget_id
    UNION ALL SELECT 'budget_cell', count(*) FROM budget_facts GROUP BY year, month, category_id, channel
)
SELECT check_name, count(*) FILTER (copies > 1) AS repeated_keys,
       sum(if(copies > 1, copies, 0))::BIGINT AS rows_involved, repeated_keys = 0 AS passed
FROM holders
GROUP BY check_name
