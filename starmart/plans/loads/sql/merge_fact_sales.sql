WITH current_orders AS (
    FROM (SELECT *, 0 AS batch_no FROM stg_orders UNION ALL FROM orders_batch)
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id)
),
current_lines AS (
    FROM (SELECT *, 0 AS batch_no FROM stg_lines UNION ALL FROM order_items_batch WHERE order_item_id IS NOT NULL)
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_item_id)
)
SELECT order_item_id AS order_item_id_src, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key, order_status,
       quantity, (quantity * l.unit_price::DECIMAL(20, 2) - discount_amount)::DECIMAL(20, 2) AS net_amount,
       (net_amount - quantity * cost_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS margin_amount,
       greatest(l.batch_no, o.batch_no) AS batch_no
FROM current_lines l
JOIN current_orders o USING (order_id)
JOIN customer_dim USING (customer_id) JOIN channel_dim USING (channel) JOIN product_dim USING (product_id)
WHERE quantity > 0 AND l.unit_price >= 0 AND year(order_date) BETWEEN 2024 AND 2026
  AND order_status IN ('Completed', 'Returned', 'Cancelled', 'Shipped')
