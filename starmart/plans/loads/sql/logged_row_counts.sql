-- The load log without its ids and clock times.
WITH writes AS (
    SELECT unnest(['orders', 'order_items', 'payments']) AS table_name, batch_no
    FROM (SELECT 0 AS batch_no UNION ALL SELECT batch_no FROM deliveries)
)
SELECT table_name, if(batch_no = 0, 'FULL', 'INCREMENTAL') AS load_type, batch_no,
       count(record_id) AS rows_loaded, 'SUCCESS' AS status
FROM writes LEFT JOIN final_staging USING (table_name, batch_no)
GROUP BY table_name, batch_no
