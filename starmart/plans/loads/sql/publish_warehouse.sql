SELECT 'staging' AS layer, 'customers' AS table_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'staging', 'categories', count(*) FROM stg_categories
UNION ALL SELECT 'staging', 'products', count(*) FROM stg_products
UNION ALL SELECT 'staging', 'orders', count(*) FROM stg_orders
UNION ALL SELECT 'staging', 'order_items', count(*) FROM stg_lines
UNION ALL SELECT 'staging', 'payments', count(*) FROM stg_payments
UNION ALL SELECT 'staging', 'stock_movements', count(*) FROM stg_movements
UNION ALL SELECT 'staging', 'budget', count(*) FROM stg_budget
UNION ALL SELECT 'warehouse', 'dim_date', 1096
UNION ALL SELECT 'warehouse', 'dim_customer', count(*) FROM customer_dim
UNION ALL SELECT 'warehouse', 'dim_product', count(*) FROM product_dim
UNION ALL SELECT 'warehouse', 'dim_channel', count(*) FROM channel_dim
UNION ALL SELECT 'warehouse', 'fact_sales', count(*) FROM sales
UNION ALL SELECT 'warehouse', 'fact_stock', count(*) FROM stock
UNION ALL SELECT 'warehouse', 'fact_budget', count(*) FROM budget_facts
UNION ALL SELECT 'control', 'load_watermark', 3
