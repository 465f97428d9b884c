SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_actual, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month_num, strftime(d, '%B') AS month_name, day(d)::INT AS day_num, strftime(d, '%A') AS day_name,
       strftime(d, '%w')::INT AS day_of_week, isodow(d) > 5 AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season,
       (SELECT count(*) FROM stg_orders WHERE order_date = d) AS orders_count,
       (SELECT count(*) FROM stg_payments WHERE payment_date = d) AS payments_count,
       (SELECT count(*) FROM stg_movements WHERE movement_date = d) AS stock_movements_count
FROM (SELECT DATE '2024-01-01' + range::INT AS d FROM range(1096))
