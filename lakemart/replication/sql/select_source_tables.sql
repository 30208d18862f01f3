SELECT table_name, key_column, key_type, column_count
FROM (${replication.first_column_per_table})
WHERE db_name = 'source'
    AND table_schema = 'public'
    AND table_name NOT IN ('pg_buffercache', 'pg_stat_statements')
