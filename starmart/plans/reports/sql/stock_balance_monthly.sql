WITH months AS (
    SELECT product_id, warehouse,
           unnest(generate_series(min(stock_month), (SELECT max(stock_month) FROM stock), INTERVAL 1 MONTH))::DATE AS stock_month
    FROM stock GROUP BY product_id, warehouse
)
SELECT m.product_id, m.warehouse, m.stock_month,
       sum(if(s.stock_month = m.stock_month, s.qty_in, 0))::BIGINT AS qty_in,
       sum(if(s.stock_month = m.stock_month, s.qty_out, 0))::BIGINT AS qty_out,
       sum(s.qty_in - s.qty_out)::BIGINT AS closing_qty
FROM months m
JOIN stock s ON s.product_id = m.product_id AND s.warehouse IS NOT DISTINCT FROM m.warehouse AND s.stock_month <= m.stock_month
GROUP BY ALL
