SELECT order_item_id, l.order_id, l.product_id, o.order_id IS NOT NULL AS order_found,
       p.product_id IS NOT NULL AS product_found, order_date, order_status, cost_price AS cost_unit_price,
       if(c.category_id IS NULL, 'UNKNOWN', category_name) AS category_name
FROM stg_lines l
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM stg_orders ORDER BY ALL) o ON o.order_id = l.order_id
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM stg_products ORDER BY ALL) p ON p.product_id = l.product_id
LEFT JOIN (SELECT DISTINCT ON (category_id) * FROM stg_categories ORDER BY ALL) c ON c.category_id = p.category_id
