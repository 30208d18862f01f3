WITH seen AS (
    SELECT 'product_feed' AS table_name, price AS row_key, ${plans.first_run} AS first_run,
        list_sum([
            product_id IS NULL, product_name IS NULL, category IS NULL, price IS NULL,
            _synced_at IS NULL
        ]::INT[]) AS nulls,
        length(concat(product_name, category)) AS chars
    FROM product_feed
),
arrived (table_name, arrived_at, row_key, nulls, chars) AS (
    SELECT table_name, run_at, row_key::VARCHAR, nulls, chars FROM (${plans.carried})
    UNION ALL
    SELECT 'lake_files', ${plans.first_run}, file_path, 0, length(file_path || content)
    FROM (SELECT *, modified_at AS _landed_at FROM lake_files)
    UNION ALL
    SELECT 'db_columns', TIMESTAMP '2024-07-01', db_name, 0,
        length(concat(db_name, table_schema, table_name, table_type, column_name, data_type))
    FROM db_columns
    UNION ALL
    SELECT 'dimdate', TIMESTAMP '2024-07-01', date::VARCHAR,
        list_sum([date IS NULL, year IS NULL, month IS NULL, day IS NULL, _synced_at IS NULL]::INT[]), 0
    FROM dimdate
),
outcomes AS (
    SELECT run_at, unnest(['lake_files', 'db_columns', 'dimdate', 'product_feed']) AS table_name
    FROM (${plans.runs})
)
SELECT run_at, o.table_name,
    if(max(arrived_at) = run_at, 'written', 'no_new_data') AS status,
    count(arrived_at) AS target_rows,
    count(DISTINCT row_key) AS distinct_keys,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells,
    coalesce(sum(chars), 0)::BIGINT AS text_chars
FROM outcomes o LEFT JOIN arrived a ON a.table_name = o.table_name AND arrived_at <= run_at
GROUP BY run_at, o.table_name
