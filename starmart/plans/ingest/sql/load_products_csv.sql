FROM feed_products
