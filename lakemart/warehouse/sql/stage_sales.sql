SELECT _synced_at AS synced_at,
    sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount
FROM salesfact
ORDER BY synced_at NULLS LAST
