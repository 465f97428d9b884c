SELECT min(first_day) AS first_order_date, max(last_day) AS last_order_date, count(*) AS orders_count
FROM (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM stg_orders GROUP BY order_id)
