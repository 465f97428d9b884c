SELECT * RENAME (product_id AS product_id_src) FROM product_dim
