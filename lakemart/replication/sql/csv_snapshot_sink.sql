SELECT * FROM customer_feed
