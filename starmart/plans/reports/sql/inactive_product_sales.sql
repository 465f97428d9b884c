SELECT product_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(net) AS net_revenue,
       max(order_date) AS last_order_date
FROM completed_lines
WHERE product_id IN (SELECT product_id FROM stg_products WHERE active_flag = 0)
GROUP BY ALL
