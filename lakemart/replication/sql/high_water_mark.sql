SELECT 'salesfact' AS table_name, max(sales_id) AS mark FROM salesfact
UNION ALL SELECT 'customer_feed', max(change_id) FROM customer_feed
UNION ALL SELECT 'product_feed', max(change_id) FROM product_feed
UNION ALL SELECT 'salesperson_feed', max(change_id) FROM salesperson_feed
