WITH findings(table_name, id, all_rows, anomalies) AS (
    SELECT 'shop_orders', order_id, count(*) OVER (), [
        if(count(*) OVER (PARTITION BY order_id) > 1, 'duplicate_key', NULL),
        if(customer_id IN (SELECT customer_id FROM stg_customers), NULL, 'orphan'),
        if(order_date IS NULL, 'missing_date', NULL),
        if(channel NOT IN ('Online', 'Store', 'Partner') AND strlen(channel) = length(channel)
           AND lower(trim(channel, ' ')) IN ('online', 'store', 'partner'), 'casing', NULL)]
    FROM stg_orders
    UNION ALL SELECT 'order_items', order_item_id, count(*) OVER (), [
        if(count(*) OVER (PARTITION BY order_item_id) > 1, 'duplicate_key', NULL),
        if(order_id IN (SELECT order_id FROM stg_orders) AND product_id IN (SELECT product_id FROM stg_products), NULL, 'orphan'),
        if(unit_price < 0 OR discount_amount < 0, 'negative_amount', NULL)]
    FROM stg_lines
    UNION ALL SELECT 'payments', payment_id, count(*) OVER (), [
        if(count(*) OVER (PARTITION BY payment_id) > 1, 'duplicate_key', NULL),
        if(order_id IN (SELECT order_id FROM stg_orders), NULL, 'orphan'),
        if(amount < 0, 'negative_amount', NULL),
        if(payment_date IS NULL, 'missing_date', NULL),
        if(payment_method NOT IN ('Card', 'Cash', 'Transfer') AND strlen(payment_method) = length(payment_method)
           AND lower(trim(payment_method, ' ')) IN ('card', 'cash', 'transfer'), 'casing', NULL)]
    FROM stg_payments
)
SELECT table_name, anomaly,
       CASE WHEN anomaly IN ('duplicate_key', 'orphan') THEN 'high' WHEN anomaly = 'casing' THEN 'low' ELSE 'medium' END AS severity,
       count(*) AS issue_count, count(*) / max(all_rows) AS issue_rate, min(id) AS example_id
FROM (SELECT *, unnest(anomalies) AS anomaly FROM findings)
WHERE anomaly IS NOT NULL
GROUP BY table_name, anomaly
