FROM feed_customers
