-- The terms that the cross-check statements share: staging, the star, parsed CSV lines and routed deliveries.
WITH RECURSIVE
exported_customers AS (SELECT * REPLACE (nullif(trim(email, ' '), '') AS email) FROM shop_customers),
stg_customers AS (FROM exported_customers WHERE customer_id IS NOT NULL),
stg_categories AS (FROM categories WHERE category_id IS NOT NULL),
stg_products AS (FROM products WHERE product_id IS NOT NULL),
stg_orders AS (FROM shop_orders WHERE order_id IS NOT NULL),
stg_lines AS (FROM order_items WHERE order_item_id IS NOT NULL),
stg_payments AS (FROM payments WHERE payment_id IS NOT NULL),
stg_movements AS (FROM stock_movements WHERE movement_id IS NOT NULL),
stg_budget AS (FROM sales_budget WHERE budget_id IS NOT NULL),

priced_lines AS (
    SELECT *, (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS gross,
           (gross - discount_amount)::DECIMAL(20, 2) AS net
    FROM stg_lines
),
completed_lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month
    FROM priced_lines JOIN stg_orders USING (order_id)
    WHERE order_status = 'Completed'
),

customer_dim AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
    FROM (
        FROM stg_customers WHERE customer_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY signup_date, customer_name, segment, city, country, email) = 1
    )
),
product_dim AS (
    SELECT row_number() OVER (ORDER BY product_id, product_name, category_id, category_name, department,
                                       unit_price, cost_price, active_flag) AS product_key,
           product_id, product_name, category_id, category_name, department, unit_price, cost_price, active_flag
    FROM stg_products LEFT JOIN stg_categories USING (category_id)
),
channel_dim AS (
    SELECT row_number() OVER (ORDER BY channel) AS channel_key, channel FROM stg_orders GROUP BY channel
),
sales AS (
    SELECT l.*, order_date, date_trunc('month', order_date)::DATE AS order_month, order_status,
           year(order_date)::INT AS year, month(order_date)::INT AS month_num,
           customer_id, customer_key, signup_date, segment, channel, channel_key,
           product_key, category_id, category_name, department, cost_price,
           (quantity * cost_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS cost, (net - cost)::DECIMAL(20, 2) AS margin
    FROM priced_lines l
    JOIN stg_orders USING (order_id)
    JOIN customer_dim USING (customer_id)
    JOIN channel_dim USING (channel)
    JOIN product_dim USING (product_id)
    WHERE quantity > 0 AND l.unit_price >= 0 AND year(order_date) BETWEEN 2024 AND 2026
      AND order_status IN ('Completed', 'Returned', 'Cancelled', 'Shipped')
),
completed_sales AS (FROM sales WHERE order_status = 'Completed'),
stock AS (
    SELECT movement_id, movement_date, date_trunc('month', movement_date)::DATE AS stock_month,
           product_id, product_key, warehouse,
           if(movement_type = 'IN', quantity, 0) AS qty_in, if(movement_type = 'OUT', quantity, 0) AS qty_out
    FROM stg_movements JOIN product_dim USING (product_id)
    WHERE movement_type IN ('IN', 'OUT') AND quantity > 0 AND year(movement_date) BETWEEN 2024 AND 2026
),
budget_facts AS (
    FROM stg_budget LEFT JOIN stg_categories USING (category_id) LEFT JOIN channel_dim USING (channel)
),

feed_fields AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*)?,)+') THEN [
               nullif(if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[:-2]), '')
               FOR f IN regexp_extract_all(line_text || ',', '(?s)("([^"]|"")*"|[^",][^,]*)?,')
           ] END AS fields
    FROM feed_lines
),
feed_columns(entity, position, column_name, kind) AS (
    VALUES ('customers', 1, 'customer_id', 'bigint'), ('customers', 6, 'signup_date', 'date'),
           ('products', 1, 'product_id', 'bigint'), ('products', 3, 'category_id', 'bigint'),
           ('products', 4, 'unit_price', 'price'), ('products', 5, 'cost_price', 'price'),
           ('products', 6, 'active_flag', 'int')
),
feed_faults AS (
    SELECT line_id, min_by(column_name, position) AS column_name
    FROM (SELECT *, fields[position] AS v FROM feed_fields JOIN feed_columns USING (entity))
    WHERE if(v IS NULL, position = 1, NOT CASE kind
        WHEN 'bigint' THEN v SIMILAR TO '-?[0-9]+' AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'int' THEN v SIMILAR TO '-?[0-9]+' AND try_cast(v AS INT) IS NOT NULL
        WHEN 'price' THEN v SIMILAR TO '-?0*[0-9]{1,8}(\.[0-9][0-9]?)?'
        ELSE v SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL END)
    GROUP BY line_id
),
feed_screened AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM if(entity = 'customers', 7, 6) THEN 'MALFORMED_LINE'
                   WHEN fields[1] IS NULL THEN 'MISSING_KEY'
                   WHEN column_name IS NOT NULL THEN 'UNREADABLE_VALUE' END AS reason_code
    FROM feed_fields LEFT JOIN feed_faults USING (line_id)
    WHERE line_no > 1 AND entity IN ('customers', 'products')
),
feed_customers AS (
    SELECT line_id, batch_no, try_cast(fields[1] AS BIGINT) AS customer_id, fields[2] AS customer_name,
           nullif(trim(fields[3], ' '), '') AS email, fields[4] AS city, fields[5] AS country,
           try_cast(fields[6] AS DATE) AS signup_date, fields[7] AS segment
    FROM feed_screened WHERE entity = 'customers' AND reason_code IS NULL
),
feed_products AS (
    SELECT line_id, batch_no, try_cast(fields[1] AS BIGINT) AS product_id, fields[2] AS product_name,
           try_cast(fields[3] AS BIGINT) AS category_id, try_cast(fields[4] AS DECIMAL(10, 2)) AS unit_price,
           try_cast(fields[5] AS DECIMAL(10, 2)) AS cost_price, try_cast(fields[6] AS INT) AS active_flag
    FROM feed_screened WHERE entity = 'products' AND reason_code IS NULL
),

-- Orders, lines and payments in one shape. The first export is delivery 0.
records(table_name, batch_no, record_id, record_date) AS (
    SELECT 'orders', 0, order_id, order_date FROM stg_orders
    UNION ALL SELECT 'order_items', 0, order_item_id, NULL FROM stg_lines
    UNION ALL SELECT 'payments', 0, payment_id, payment_date FROM stg_payments
    UNION ALL SELECT 'orders', batch_no, order_id, order_date FROM orders_batch
    UNION ALL SELECT 'order_items', batch_no, order_item_id, NULL FROM order_items_batch
    UNION ALL SELECT 'payments', batch_no, payment_id, payment_date FROM payments_batch
),
deliveries AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn FROM records WHERE batch_no > 0 GROUP BY batch_no
),
-- The whole of staging after each turn: what it held before, plus what the turn's delivery may add.
staging_after(turn, table_name, batch_no, record_id, record_date) AS (
    SELECT 0::BIGINT, * FROM records WHERE batch_no = 0
    UNION ALL (
        SELECT turn + 1, * EXCLUDE (turn) FROM staging_after WHERE turn < (SELECT max(turn) FROM deliveries)
        UNION ALL
        SELECT turn, r.table_name, batch_no, r.record_id, r.record_date
        FROM records r
        JOIN deliveries USING (batch_no)
        LEFT JOIN (SELECT table_name, max(record_date) AS latest FROM staging_after GROUP BY ALL) USING (table_name)
        ANTI JOIN staging_after s ON s.table_name = r.table_name AND s.record_id = r.record_id
        WHERE turn = (SELECT coalesce(max(turn), 0) + 1 FROM staging_after) AND r.record_id IS NOT NULL
          AND (r.table_name = 'order_items' OR r.record_date > coalesce(latest, DATE '2000-01-01'))
    )
),
final_staging AS (
    SELECT * EXCLUDE (turn) FROM staging_after WHERE turn = (SELECT coalesce(max(turn), 0) FROM deliveries)
),
final_orders AS (
    SELECT *, 0 AS batch_no FROM stg_orders
    UNION ALL
    FROM orders_batch b SEMI JOIN final_staging s
        ON table_name = 'orders' AND s.batch_no = b.batch_no AND record_id = order_id AND record_date = order_date
),
final_lines AS (
    SELECT *, 0 AS batch_no FROM stg_lines
    UNION ALL
    FROM order_items_batch b SEMI JOIN final_staging s
        ON table_name = 'order_items' AND s.batch_no = b.batch_no AND record_id = order_item_id
),
-- Valid lines of valid orders, with the delivery from which both are staged. They came as CSV: empty is null.
final_candidates AS (
    SELECT order_item_id, order_id, order_date, quantity, customer_id, product_id, nullif(channel, '') AS channel,
           (quantity * unit_price::DECIMAL(20, 2) - discount_amount)::DECIMAL(20, 2) AS net,
           greatest(l.batch_no, o.batch_no) AS since
    FROM final_lines l JOIN final_orders o USING (order_id)
    WHERE quantity > 0 AND unit_price >= 0 AND year(order_date) BETWEEN 2024 AND 2026
      AND order_status IN ('Completed', 'Returned', 'Cancelled', 'Shipped')
),
final_sales AS (
    FROM final_candidates JOIN product_dim USING (product_id) JOIN channel_dim USING (channel)
    WHERE customer_id IN (SELECT customer_id FROM stg_customers WHERE customer_name != '')
)
