SELECT 'customer_city_variants' AS check_name, upper(trim(city, ' ')) AS normalized_probe, count(*) AS rows_seen
FROM stg_customers
GROUP BY ALL
