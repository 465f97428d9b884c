WITH matched AS (
    SELECT *, (SELECT max(budget_amount) FROM stg_budget b
               WHERE b.year = s.year AND b.month = s.month_num AND b.category_id = s.category_id AND b.channel = s.channel) AS target
    FROM completed_sales s
),
cells AS (
    SELECT year, month_num, monthname(order_month) AS month_name, category_name, channel AS channel_name,
           sum(net) AS actual_revenue, max(target) AS budget_revenue
    FROM matched GROUP BY ALL
),
in_cents AS (SELECT *, (actual_revenue * 100)::HUGEINT AS a, nullif((budget_revenue * 100)::HUGEINT, 0) AS b FROM cells)
SELECT * EXCLUDE (a, b), (sign(a * b) * ((abs(a) * 2000 // abs(b) + 1) // 2))::DOUBLE / 10 AS achievement_pct FROM in_cents
