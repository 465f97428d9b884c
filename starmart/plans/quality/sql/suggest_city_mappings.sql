-- The known spellings of each city.
WITH known(written, city) AS (
    VALUES ('CASABLANCA', 'Casablanca'), ('RABAT', 'Rabat'), ('MARRAKECH', 'Marrakech'), ('FES', 'Fes'), ('FEZ', 'Fes'),
           ('TANGIER', 'Tangier'), ('TANGER', 'Tangier'), ('AGADIR', 'Agadir')
),
unmapped AS (
    SELECT upper(trim(city, ' ')) AS spelling, count(*) AS rows_seen,
           regexp_replace(spelling, '[^\x00-\x7f]', '?', 'g') AS one_byte_per_letter
    FROM stg_customers GROUP BY 1 HAVING spelling NOT IN (SELECT written FROM known)
)
SELECT spelling, rows_seen, city AS suggested_city, levenshtein(one_byte_per_letter, written)::INT AS edits
FROM unmapped LEFT JOIN known ON levenshtein(one_byte_per_letter, written) <= length(written) // 3
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, city) = 1
