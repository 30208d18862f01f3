WITH seen AS (
    SELECT *, 'salesfact' AS table_name, sales_id AS row_key, ${plans.first_run} AS first_run
    FROM salesfact
)
SELECT * EXCLUDE (table_name, row_key, first_run, run_at),
    if(run_at = TIMESTAMP '2024-10-01', TIMESTAMP '2025-01-01', run_at) AS ingestion_time
FROM (${plans.carried})
