WITH headers AS (
    SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM feed_fields WHERE line_no = 1
),
cells AS (
    SELECT h.*, line_id, fields[position] AS v
    FROM headers h LEFT JOIN (FROM feed_fields WHERE line_no > 1) f ON f.file_id = h.file_id AND len(fields) = width
)
SELECT file_id, position, column_name,
       CASE count(v)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(v AS BIGINT)) FILTER (v SIMILAR TO '-?[0-9]+') THEN 'integer'
           WHEN count(*) FILTER (v SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
           WHEN count(try_cast(v AS DATE)) FILTER (v SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND v >= '0001') THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(v) AS value_count, count(line_id) - count(v) AS null_count
FROM cells
GROUP BY file_id, position, column_name
