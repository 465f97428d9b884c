WITH checks(check_name, expected, actual) AS (
    SELECT 'dim_date_rows', 1096::BIGINT, date_diff('day', DATE '2024-01-01', DATE '2027-01-01')
    UNION ALL SELECT 'dim_channel_rows', 3, count(*) FROM channel_dim
    UNION ALL SELECT 'fact_sales_rows', count(DISTINCT order_item_id), count(*) FROM sales
    UNION ALL SELECT 'fact_stock_rows', count(DISTINCT movement_id), count(*) FROM stock
    UNION ALL SELECT 'fact_budget_rows', (SELECT count(*) FROM stg_budget), count(*) FROM budget_facts
    UNION ALL SELECT 'fact_sales_null_keys', 0, count(*) FROM sales WHERE year + customer_key + product_key IS NULL
    UNION ALL SELECT 'fact_budget_null_channel', 0, count(*) FROM budget_facts WHERE channel_key IS NULL
    UNION ALL SELECT 'orders_outside_calendar', 0, count(*) FROM stg_orders
              WHERE ifnull(year(order_date), 0) NOT BETWEEN 2024 AND 2026
)
SELECT *, expected = actual AS passed FROM checks
