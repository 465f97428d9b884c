SELECT order_id, order_date, order_month, channel, order_status, product_id, product_name, category_name,
       quantity, l.unit_price, discount_amount, gross AS gross_amount, net AS net_amount
FROM completed_lines l LEFT JOIN product_dim USING (product_id)
