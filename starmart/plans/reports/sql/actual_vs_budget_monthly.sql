WITH months AS (
    SELECT year, month_num, monthname(order_month) AS month_name, sum(net) AS actual_total,
           (SELECT sum(budget_amount) FROM stg_budget b WHERE b.year = s.year AND b.month = s.month_num) AS budget_total
    FROM completed_sales s GROUP BY year, month_num, order_month
),
in_cents AS (SELECT *, (actual_total * 100)::HUGEINT AS a, nullif((budget_total * 100)::HUGEINT, 0) AS b FROM months)
SELECT * EXCLUDE (a, b), (sign(a * b) * ((abs(a) * 2000 // abs(b) + 1) // 2))::DOUBLE / 10 AS pct_of_budget FROM in_cents
