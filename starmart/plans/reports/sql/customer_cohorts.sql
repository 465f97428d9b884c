WITH sizes AS (SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS cohort_size FROM customer_dim GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS active_share, sum(net) AS net_revenue
FROM completed_sales JOIN sizes ON cohort_month = date_trunc('month', signup_date)
GROUP BY cohort_month, order_month, cohort_size
