-- Each table's failures are counted under the labels '<column> <rule>'.
WITH tallies(table_name, checked_rows, failures) AS (
    SELECT 'shop_customers', count(*), MAP {
        'customer_id unique': count_if(copies > 1),
        'customer_name required': count_if(customer_name IS NULL),
        'segment allowed': count_if(segment NOT IN ('Retail', 'SMB', 'Enterprise'))}
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM stg_customers)
    UNION ALL SELECT 'categories', count(*), MAP {
        'category_id unique': count_if(copies > 1),
        'category_name required': count_if(category_name IS NULL)}
    FROM (SELECT *, count(*) OVER (PARTITION BY category_id) AS copies FROM stg_categories)
    UNION ALL SELECT 'products', count(*), MAP {
        'product_id unique': count_if(copies > 1),
        'product_name required': count_if(product_name IS NULL),
        'category_id required': count_if(category_id IS NULL),
        'unit_price required': count_if(unit_price IS NULL),
        'active_flag allowed': count_if(active_flag NOT IN (0, 1)),
        'cost_price range': count_if(cost_price <= 0),
        'unit_price range': count_if(active_flag = 1 AND unit_price <= 0),
        'category_id reference': count(category_id) FILTER (category_id NOT IN (SELECT category_id FROM stg_categories))}
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM stg_products)
    UNION ALL SELECT 'shop_orders', count(*), MAP {
        'order_id unique': count_if(copies > 1),
        'customer_id required': count_if(customer_id IS NULL),
        'order_date required': count_if(order_date IS NULL),
        'channel allowed': count_if(channel NOT IN ('Online', 'Store', 'Partner')),
        'order_status allowed': count_if(order_status NOT IN ('Completed', 'Returned', 'Cancelled', 'Shipped'))}
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM stg_orders)
    UNION ALL SELECT 'order_items', count(*), MAP {
        'order_item_id unique': count_if(copies > 1),
        'order_id required': count_if(order_id IS NULL),
        'product_id required': count_if(product_id IS NULL),
        'quantity required': count_if(quantity IS NULL),
        'unit_price required': count_if(unit_price IS NULL),
        'quantity range': count_if(quantity <= 0),
        'discount_amount range': count_if(discount_amount < 0)}
    FROM (SELECT *, count(*) OVER (PARTITION BY order_item_id) AS copies FROM stg_lines)
    UNION ALL SELECT 'payments', count(*), MAP {
        'payment_id unique': count_if(copies > 1),
        'order_id required': count_if(order_id IS NULL),
        'payment_date required': count_if(payment_date IS NULL),
        'amount required': count_if(amount IS NULL),
        'payment_method allowed': count_if(payment_method NOT IN ('Card', 'Cash', 'Transfer')),
        'payment_status allowed': count_if(payment_status NOT IN ('Paid', 'Pending', 'Refunded', 'Cancelled'))}
    FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS copies FROM stg_payments)
    UNION ALL SELECT 'stock_movements', count(*), MAP {
        'movement_id unique': count_if(copies > 1),
        'product_id required': count_if(product_id IS NULL),
        'movement_date required': count_if(movement_date IS NULL),
        'movement_type required': count_if(movement_type IS NULL),
        'quantity required': count_if(quantity IS NULL),
        'movement_type allowed': count_if(movement_type NOT IN ('IN', 'OUT')),
        'quantity range': count_if(quantity <= 0)}
    FROM (SELECT *, count(*) OVER (PARTITION BY movement_id) AS copies FROM stg_movements)
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name, split_part(entry.key, ' ', 2) AS rule,
       checked_rows, ifnull(entry.value, 0)::BIGINT AS failed_rows
FROM (SELECT *, unnest(map_entries(failures)) AS entry FROM tallies)
