WITH versions(table_name, id, batch_no, content) AS (
    SELECT 'orders', order_id, batch_no,
           [customer_id::VARCHAR, order_date::VARCHAR, channel, order_status, city]
    FROM (SELECT DISTINCT ON (order_id, batch_no) * FROM (FROM orders_batch UNION ALL SELECT *, 0 FROM shop_orders) ORDER BY ALL)
    UNION ALL SELECT 'order_items', order_item_id, batch_no,
           [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR, discount_amount::VARCHAR]
    FROM (SELECT DISTINCT ON (order_item_id, batch_no) *
          FROM (FROM order_items_batch UNION ALL SELECT *, 0 FROM order_items) ORDER BY ALL)
    UNION ALL SELECT 'payments', payment_id, batch_no,
           [order_id::VARCHAR, payment_date::VARCHAR, payment_method, payment_status, amount::VARCHAR]
    FROM (SELECT DISTINCT ON (payment_id, batch_no) * FROM (FROM payments_batch UNION ALL SELECT *, 0 FROM payments) ORDER BY ALL)
),
layouts(table_name, names) AS (
    VALUES ('orders', ['customer_id', 'order_date', 'channel', 'order_status', 'city']),
           ('order_items', ['order_id', 'product_id', 'quantity', 'unit_price', 'discount_amount']),
           ('payments', ['order_id', 'payment_date', 'payment_method', 'payment_status', 'amount'])
)
SELECT new.table_name, new.batch_no,
       [names[i] FOR i IN range(1, 6) IF new.content[i] IS DISTINCT FROM old.content[i]] AS changed_columns,
       count(*) AS resent_ids
FROM versions new
ASOF JOIN versions old ON new.table_name = old.table_name AND new.id = old.id AND new.batch_no > old.batch_no
JOIN layouts ON layouts.table_name = new.table_name
GROUP BY 1, 2, 3
