SELECT ifnull(category_name, 'UNKNOWN') AS category_name, count(DISTINCT order_id) AS completed_orders,
       sum(net) AS net_revenue
FROM completed_lines LEFT JOIN product_dim USING (product_id)
GROUP BY 1
