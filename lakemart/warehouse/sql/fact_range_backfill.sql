WITH sales AS (
    SELECT *, coalesce(date BETWEEN '2024-08-15' AND '2024-09-30', false) AS reloaded FROM salesfact
)
SELECT _synced_at AS synced_at,
    sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    if(reloaded, TIMESTAMP '2025-01-01', TIMESTAMP '2024-10-01') AS ingestion_time
FROM sales
WHERE reloaded OR _landed_at <= TIMESTAMP '2024-10-01'
