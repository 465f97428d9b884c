UNPIVOT (
    SELECT (SELECT count(*) FROM stg_customers) AS customers, (SELECT count(*) FROM stg_categories) AS categories,
           (SELECT count(*) FROM stg_products) AS products, (SELECT count(*) FROM stg_orders) AS orders,
           (SELECT count(*) FROM stg_lines) AS order_items, (SELECT count(*) FROM stg_payments) AS payments,
           (SELECT count(*) FROM stg_movements) AS stock_movements
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
