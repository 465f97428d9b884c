SELECT grouping(year, department, channel, segment)::INT AS rolled_up, year, department, channel AS channel_name, segment,
       sum(gross) AS gross_amount, sum(discount_amount) AS discount_amount, sum(net) AS net_amount,
       sum(cost) AS cost_amount, sum(margin) AS margin_amount
FROM completed_sales
GROUP BY CUBE (year, department, channel, segment)
HAVING count(*) > 0
