WITH seen AS (
    SELECT *, 'product_feed' AS table_name, change_id AS row_key, ${plans.first_run} AS first_run
    FROM product_feed
)
SELECT * EXCLUDE (table_name, row_key, first_run, run_at),
    table_name || strftime(run_at, '_%Y%m%d%H%M%S') AS batch_label
FROM (${plans.carried})
