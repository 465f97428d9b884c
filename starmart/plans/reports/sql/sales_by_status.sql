SELECT order_status, count(*) AS line_count, sum(net) AS net_amount FROM sales GROUP BY ALL
