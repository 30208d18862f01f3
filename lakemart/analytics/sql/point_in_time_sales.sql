WITH sales AS (
    SELECT *,
        (SELECT arg_max(f, change_id) FROM customer_feed f
            WHERE f.customer_id = s.customer_id AND f._landed_at::DATE <= s.date) AS buyer,
        (SELECT arg_max(f, change_id) FROM product_feed f
            WHERE f.product_id = s.product_id AND f._landed_at::DATE <= s.date) AS item,
        (SELECT arg_max(f, change_id) FROM salesperson_feed f
            WHERE f.salesperson_id = s.salesperson_id AND f._landed_at::DATE <= s.date) AS seller
    FROM salesfact s
)
SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    if(buyer._deleted, NULL, buyer.country) AS country,
    if(item._deleted, NULL, item.category) AS category,
    if(item._deleted, NULL, item.price) AS list_price,
    if(seller._deleted, NULL, seller.region) AS region,
    len([1 FOR gone IN [buyer._deleted, item._deleted, seller._deleted] IF NOT gone])::INT
        AS states_found
FROM sales
