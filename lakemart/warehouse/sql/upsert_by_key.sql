WITH batch AS (${warehouse.filter_newly_synced})
SELECT _synced_at AS synced_at,
    sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount
FROM salesfact ANTI JOIN batch USING (sales_id)
WHERE _landed_at <= TIMESTAMP '2024-10-01'
UNION ALL FROM batch
