SELECT order_item_id AS order_item_id_src, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key, quantity,
       net AS net_amount, since AS batch_no
FROM final_sales
WHERE since > 0
