SELECT order_date, count(*) AS orders_count FROM final_orders WHERE order_date >= DATE '2025-04-01' GROUP BY ALL
