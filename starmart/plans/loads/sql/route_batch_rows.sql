WITH marks AS (
    SELECT table_name, d.batch_no, max(record_date) AS latest
    FROM deliveries d JOIN final_staging s ON s.batch_no < d.batch_no
    GROUP BY ALL
),
arrivals AS (SELECT table_name, record_id, min(batch_no) AS first_staged FROM final_staging GROUP BY ALL)
SELECT table_name, batch_no, record_id, record_date,
       if(table_name = 'order_items', NULL, ifnull(latest, DATE '2000-01-01')) AS watermark,
       CASE WHEN record_id IS NULL THEN 'MISSING_KEY'
            WHEN record_date IS NULL AND watermark IS NOT NULL THEN 'MISSING_DATE'
            WHEN record_date <= watermark THEN 'LATE'
            WHEN first_staged < batch_no THEN 'KNOWN_KEY'
            ELSE 'APPENDED' END AS outcome
FROM records LEFT JOIN marks USING (table_name, batch_no) LEFT JOIN arrivals USING (table_name, record_id)
WHERE batch_no > 0
