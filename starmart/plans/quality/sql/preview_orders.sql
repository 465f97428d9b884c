FROM stg_orders ORDER BY order_date DESC NULLS LAST, order_id, customer_id, channel, order_status, city LIMIT 10
