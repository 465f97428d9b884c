SELECT *, actual_total::DOUBLE / nullif(budget_total, 0) AS attainment
FROM (SELECT year, month_num, channel, sum(net) AS actual_total FROM completed_sales GROUP BY ALL)
LEFT JOIN (SELECT year, month AS month_num, channel, sum(budget_amount) AS budget_total FROM stg_budget GROUP BY ALL)
    USING (year, month_num, channel)
