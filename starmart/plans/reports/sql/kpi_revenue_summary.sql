SELECT sum(gross) AS gross_revenue, sum(net) AS net_revenue, count(DISTINCT order_id) AS completed_orders,
       net_revenue::DOUBLE / completed_orders AS average_order_value
FROM completed_lines LEFT JOIN product_dim USING (product_id)
