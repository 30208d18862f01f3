WITH first_fact AS (FROM salesfact WHERE _landed_at <= TIMESTAMP '2024-07-01'),
first_mark AS (SELECT max(_synced_at) FROM first_fact),
second_batch AS (
    FROM salesfact s
    WHERE _landed_at <= TIMESTAMP '2024-10-01' AND (
        (FROM first_mark) IS NULL OR _synced_at > (FROM first_mark)
        OR _synced_at > (FROM first_mark) - INTERVAL 7 DAY AND sales_id IS NOT NULL
            AND NOT EXISTS (FROM first_fact f WHERE f.sales_id = s.sales_id))
),
second_fact AS (
    FROM first_fact ANTI JOIN second_batch USING (sales_id) UNION ALL FROM second_batch
),
second_mark AS (SELECT max(_synced_at) FROM second_fact),
third_batch AS (
    FROM salesfact s
    WHERE (FROM second_mark) IS NULL OR _synced_at > (FROM second_mark)
        OR _synced_at > (FROM second_mark) - INTERVAL 7 DAY AND sales_id IS NOT NULL
            AND NOT EXISTS (FROM second_fact f WHERE f.sales_id = s.sales_id)
)
SELECT _synced_at AS synced_at,
    sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount
FROM (FROM second_fact ANTI JOIN third_batch USING (sales_id) UNION ALL FROM third_batch)
