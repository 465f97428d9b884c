SELECT sum(gross) AS gross_amount, sum(discount_amount) AS total_discount, sum(net) AS net_amount,
       total_discount::DOUBLE / nullif(gross_amount, 0) AS discount_rate
FROM priced_lines
