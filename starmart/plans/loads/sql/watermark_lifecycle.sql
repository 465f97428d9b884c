WITH stages(stage, delivered) AS (VALUES ('seeded', false), ('advanced', true), ('reset', false)),
marks AS (SELECT *, unnest(['orders', 'payments', 'stock_movements']) AS table_name FROM stages),
dated AS (
    SELECT table_name, batch_no, record_date FROM final_staging
    UNION ALL SELECT 'stock_movements', 0, movement_date FROM stg_movements
)
SELECT stage, table_name, max(record_date) FILTER (delivered OR batch_no = 0) AS last_load_dt
FROM marks LEFT JOIN dated USING (table_name)
GROUP BY stage, table_name
