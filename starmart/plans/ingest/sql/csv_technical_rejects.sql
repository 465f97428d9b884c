SELECT line_id, entity, reason_code, if(reason_code = 'MALFORMED_LINE', NULL, column_name) AS column_name, line_text
FROM feed_screened
WHERE reason_code IS NOT NULL
