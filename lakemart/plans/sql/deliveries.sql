-- The key and times of every row of the sales and the three change feeds.
SELECT 'salesfact' AS table_name, sales_id AS row_key, _synced_at, _landed_at FROM salesfact
UNION ALL SELECT 'customer_feed', change_id, _synced_at, _landed_at FROM customer_feed
UNION ALL SELECT 'product_feed', change_id, _synced_at, _landed_at FROM product_feed
UNION ALL SELECT 'salesperson_feed', change_id, _synced_at, _landed_at FROM salesperson_feed
