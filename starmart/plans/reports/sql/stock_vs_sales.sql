WITH sold AS (
    SELECT product_id, order_month AS activity_month, sum(quantity) AS units
    FROM sales WHERE order_status IN ('Completed', 'Shipped') GROUP BY ALL
),
moved AS (SELECT product_id, stock_month AS activity_month, sum(qty_in) AS received, sum(qty_out) AS issued FROM stock GROUP BY ALL)
SELECT product_id, activity_month, ifnull(units, 0)::BIGINT AS units_sold, ifnull(received, 0)::BIGINT AS qty_in,
       ifnull(issued, 0)::BIGINT AS qty_out, qty_out - units_sold AS unexplained_qty
FROM sold FULL JOIN moved USING (product_id, activity_month)
