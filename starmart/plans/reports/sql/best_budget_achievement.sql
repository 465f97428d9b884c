WITH pairs AS (
    SELECT *, (actual_revenue * 100)::DOUBLE / (budget_total * 100)::DOUBLE AS achievement
    FROM (SELECT year, month_num, category_id, sum(net) AS actual_revenue FROM completed_sales GROUP BY ALL)
    JOIN (SELECT year, month AS month_num, category_id, sum(budget_amount) AS budget_total FROM stg_budget GROUP BY ALL)
        USING (year, month_num, category_id)
    WHERE actual_revenue IS NOT NULL AND budget_total > 0
)
SELECT (row_number() OVER (ORDER BY achievement DESC, year, month_num, category_id))::INT AS place, *
FROM pairs
QUALIFY place <= 10
