WITH scope AS (
    FROM db_columns
    WHERE table_schema = 'public'
        AND table_name NOT IN ('pg_buffercache', 'pg_stat_statements')
        AND column_name <> 'ingestion_time'
),
source AS (FROM scope WHERE db_name = 'source'),
target AS (FROM scope WHERE db_name = 'target')
SELECT table_name, column_name, source.data_type AS source_type, target.data_type AS target_type,
    CASE WHEN table_name NOT IN (SELECT table_name FROM target) THEN 'missing_table'
         WHEN table_name NOT IN (SELECT table_name FROM source) THEN 'extra_table'
         WHEN target_type IS NULL THEN 'missing_column'
         WHEN source_type IS NULL THEN 'extra_column'
         ELSE 'retyped' END AS issue
FROM source FULL JOIN target USING (table_name, column_name)
WHERE source_type IS DISTINCT FROM target_type
