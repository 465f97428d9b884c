SELECT city, sum(net) AS net_revenue FROM completed_lines GROUP BY ALL
