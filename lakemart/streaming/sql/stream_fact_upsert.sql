SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    _synced_at AS synced_at,
    count(*) OVER (PARTITION BY sales_id) AS deliveries,
    min(_landed_at) OVER (PARTITION BY sales_id) AS first_landed_at
FROM salesfact
WHERE sales_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY ${warehouse.best_first}) = 1
