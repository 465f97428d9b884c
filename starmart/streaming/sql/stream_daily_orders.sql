SELECT order_date, channel, count(*) AS orders_count, count(*) FILTER (order_status = 'Completed') AS completed_count,
       count(*) FILTER (order_status = 'Returned') AS returned_count,
       count(*) FILTER (order_status = 'Cancelled') AS cancelled_count
FROM orders_batch
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
