WITH headers AS (
    SELECT file_id, entity, string_split(line_text, ',') AS found,
           CASE entity
               WHEN 'customers' THEN ['customer_id', 'customer_name', 'email', 'city', 'country', 'signup_date', 'segment']
               WHEN 'products' THEN ['product_id', 'product_name', 'category_id', 'unit_price', 'cost_price', 'active_flag']
               ELSE [] END AS expected
    FROM feed_lines WHERE line_no = 1
)
SELECT file_id, entity, found = expected AS header_ok,
       [n FOR n IN expected IF NOT list_contains(found, n)] AS missing_columns,
       [n FOR n IN found IF NOT list_contains(expected, n)] AS extra_columns,
       (SELECT count(*) FROM feed_lines l WHERE l.file_id = h.file_id AND line_no > 1) AS data_lines
FROM headers h
