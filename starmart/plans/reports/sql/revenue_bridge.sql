WITH staged AS (SELECT order_month, ifnull(sum(net), 0) AS staging_net FROM completed_lines GROUP BY ALL),
admitted AS (
    SELECT order_month, sum(net) AS once
    FROM completed_lines
    SEMI JOIN completed_sales USING (order_id, order_date, customer_id, channel, product_id, quantity, unit_price)
    GROUP BY ALL
),
stored AS (SELECT order_month, sum(net) AS sold FROM completed_sales GROUP BY ALL)
SELECT order_month, staging_net, staging_net - ifnull(once, 0) AS excluded_net,
       ifnull(sold - once, 0) AS multiplied_net, ifnull(sold, 0) AS warehouse_net
FROM staged LEFT JOIN admitted USING (order_month) LEFT JOIN stored USING (order_month)
