WITH revenue AS (
    SELECT product_id, sum(net) AS net_revenue FROM completed_lines
    WHERE product_id IS NOT NULL GROUP BY ALL HAVING net_revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(net_revenue) OVER best AS through, sum(net_revenue) OVER () AS whole
    FROM revenue WINDOW best AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, place, through::DOUBLE / whole AS cumulative_share,
       CASE WHEN through - net_revenue < whole * 0.8 THEN 'A' WHEN through - net_revenue < whole * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
