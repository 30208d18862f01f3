WITH seen AS (SELECT *, ${plans.first_run} AS first_run FROM (${plans.deliveries})),
written AS (
    SELECT table_name, run_at, count(*) AS row_count, max(row_key) AS greatest_key
    FROM (${plans.carried})
    GROUP BY ALL
),
outcomes AS (
    SELECT run_at,
        unnest(['salesfact', 'customer_feed', 'product_feed', 'salesperson_feed']) AS table_name
    FROM (${plans.runs})
)
SELECT run_at, table_name,
    if(row_count > 0, 'written', 'no_new_data') AS status,
    if(row_count > 0, table_name || strftime(run_at, '_%Y%m%d%H%M%S'), NULL) AS batch_label,
    coalesce(row_count, 0) AS rows_written,
    max(greatest_key) OVER (PARTITION BY table_name ORDER BY run_at) AS mark
FROM outcomes LEFT JOIN written USING (table_name, run_at)
