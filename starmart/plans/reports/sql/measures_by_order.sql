SELECT order_id, count(*) AS line_count, sum(gross) AS gross_amount, sum(discount_amount) AS discount_amount,
       sum(net) AS net_amount, sum(cost) AS cost_amount, sum(margin) AS margin_amount
FROM sales
GROUP BY ALL
