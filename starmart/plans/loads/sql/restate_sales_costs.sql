WITH updates AS (
    FROM feed_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no DESC, line_id DESC) = 1
),
repriced AS (
    SELECT s.*, if(u.line_id IS NULL, s.cost_price, u.cost_price)::DECIMAL(20, 2) AS new_cost
    FROM sales s LEFT JOIN updates u USING (product_id)
)
SELECT order_month, count(*) AS line_count, count(*) FILTER (new_cost IS DISTINCT FROM cost_price) AS restated_lines,
       sum(margin) AS margin_before, sum(net - quantity * new_cost) AS margin_after
FROM repriced
GROUP BY ALL
