SELECT row_number() OVER (
           ORDER BY order_item_id, order_date, customer_key, product_key, channel_key, order_id, quantity,
                    unit_price, discount_amount, order_status) AS sales_key,
       order_item_id AS order_item_id_src, strftime(order_date, '%Y%m%d')::INT AS date_key,
       customer_key, product_key, channel_key, order_id, quantity, unit_price AS sale_unit_price,
       cost_price AS cost_unit_price, discount_amount, gross AS gross_amount, net AS net_amount,
       cost AS cost_amount, margin AS margin_amount, order_status
FROM sales
