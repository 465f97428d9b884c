SELECT budget_id, year, month AS month_num, category_id, category_name, channel_key, budget_amount, budget_qty
FROM budget_facts
