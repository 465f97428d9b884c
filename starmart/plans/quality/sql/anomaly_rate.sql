WITH bad_lines AS (
    FROM stg_lines
    WHERE quantity <= 0 OR unit_price < 0 OR discount_amount < 0
       OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM stg_products)
),
judged AS (
    SELECT channel, city,
           count(*) OVER (PARTITION BY order_id) = 1 AND order_date IS NOT NULL
           AND customer_id IN (SELECT customer_id FROM stg_customers)
           AND order_status IN ('Completed', 'Returned', 'Cancelled', 'Shipped')
           AND order_id NOT IN (SELECT order_id FROM bad_lines WHERE order_id IS NOT NULL) AS sound
    FROM stg_orders
)
SELECT scope, group_value, count(*) AS checked_orders, count(*) FILTER (sound IS NOT true) AS problem_orders,
       problem_orders / checked_orders AS anomaly_rate
FROM (SELECT sound, unnest(['all', 'channel', 'city']) AS scope, unnest([NULL, channel, upper(trim(city, ' '))]) AS group_value
      FROM judged)
GROUP BY scope, group_value
