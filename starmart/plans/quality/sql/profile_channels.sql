SELECT channel, count(*) AS orders_count FROM stg_orders GROUP BY ALL
