SELECT db_name, table_schema, table_name,
    first(column_name ORDER BY ordinal_position, column_name) AS key_column,
    first(data_type ORDER BY ordinal_position, column_name) AS key_type,
    count(*) AS column_count
FROM db_columns
GROUP BY ALL
