SELECT channel, count(DISTINCT order_id) AS completed_orders, sum(net) AS net_revenue FROM completed_lines GROUP BY ALL
