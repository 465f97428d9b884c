-- Conformed city and region for each known spelling.
WITH geography(written, city, region) AS (
    VALUES ('CASABLANCA', 'Casablanca', 'Grand Casablanca'), ('RABAT', 'Rabat', 'Rabat-Salé'),
           ('MARRAKECH', 'Marrakech', 'Marrakech-Safi'), ('FES', 'Fes', 'Fès-Meknès'), ('FEZ', 'Fes', 'Fès-Meknès'),
           ('TANGIER', 'Tangier', 'Tanger-Tétouan'), ('TANGER', 'Tangier', 'Tanger-Tétouan'),
           ('AGADIR', 'Agadir', 'Souss-Massa')
)
SELECT customer_key, customer_id AS customer_id_src, customer_name, ifnull(email, 'unknown@unknown.com') AS email,
       ifnull(g.city, 'Unknown') AS city, ifnull(g.region, 'Unknown') AS region,
       country, if(upper(trim(country, ' ')) = 'MA', 'Morocco', 'Unknown') AS country_name,
       signup_date, date_diff('day', signup_date, DATE '2026-12-31')::INT AS tenure_days, segment
FROM customer_dim c LEFT JOIN geography g ON written = upper(trim(c.city, ' '))
