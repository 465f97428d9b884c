SELECT row_number() OVER (ORDER BY movement_id, movement_date, product_key, qty_in, qty_out, warehouse) AS stock_key,
       movement_id AS movement_id_src, strftime(movement_date, '%Y%m%d')::INT AS date_key,
       product_key, qty_in, qty_out, warehouse
FROM stock
