WITH actuals AS (
    SELECT year, month_num, category_id, channel, sum(net) AS revenue, sum(quantity) AS units FROM completed_sales GROUP BY ALL
),
targets AS (
    SELECT year, month AS month_num, category_id, channel, max(budget_amount) AS amount, max(budget_qty) AS qty
    FROM stg_budget
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND category_id IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT year, month_num, category_id, channel, ifnull(revenue, 0) AS actual_revenue, ifnull(units, 0)::BIGINT AS actual_qty,
       ifnull(amount, 0)::DECIMAL(10, 2) AS budget_amount, ifnull(qty, 0) AS budget_qty,
       actual_revenue - budget_amount AS variance,
       sum(variance) OVER (PARTITION BY year, category_id, channel ORDER BY month_num) AS ytd_variance
FROM actuals FULL JOIN targets USING (year, month_num, category_id, channel)
