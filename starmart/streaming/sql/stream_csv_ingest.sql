SELECT entity, file_id, count(*) AS lines_read, count(*) - count(reason_code) AS staged_rows,
       count(reason_code) AS rejected_rows
FROM feed_screened
GROUP BY ALL
