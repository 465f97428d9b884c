WITH judged AS (
    SELECT CASE WHEN customer_id IS NULL THEN 'MISSING_KEY'
                WHEN customer_name IS NULL THEN 'MISSING_NAME'
                WHEN row_number() OVER (
                    PARTITION BY customer_id, customer_name IS NULL
                    ORDER BY signup_date, customer_name, segment, city, country, email) > 1 THEN 'DUP_CUSTOMER_ID'
           END AS reason_code, *
    FROM exported_customers
)
SELECT if(customer_id IS NULL, 'staging', 'warehouse') AS layer, * FROM judged WHERE reason_code IS NOT NULL
