WITH files AS MATERIALIZED (
    SELECT table_name, header, [r FOR r IN records[2:] IF len(r) = len(header)] AS complete
    FROM (${replication.files})
    WHERE header IS NOT NULL
),
file_columns AS (
    SELECT table_name, complete, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM files
),
typed AS (
    SELECT table_name, column_name,
        flatten(list([r[place] FOR r IN complete IF r[place] <> ''])) AS fields,
        CASE WHEN len(fields) = 0 THEN 'string'
             WHEN list_bool_and([regexp_full_match(f, '-?\d{1,18}') FOR f IN fields]) THEN 'bigint'
             WHEN list_bool_and([regexp_full_match(f, '-?\d+(\.\d+)?') FOR f IN fields]) THEN 'double'
             WHEN list_bool_and([regexp_full_match(f, 'True|False') FOR f IN fields]) THEN 'boolean'
             ELSE 'string' END AS column_type
    FROM file_columns
    WHERE column_name <> 'ingestion_time'
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, column_type, table_rows,
    table_rows - len(fields) AS null_values,
    CASE column_type
        WHEN 'bigint' THEN list_unique(fields::BIGINT[])
        WHEN 'double' THEN list_unique([f::DOUBLE + 0 FOR f IN fields])
        ELSE list_unique(fields) END::BIGINT AS distinct_values,
    coalesce(CASE column_type
        WHEN 'bigint' THEN list_sum(fields::BIGINT[])::DOUBLE
        WHEN 'double' THEN list_sum(fields::DOUBLE[])
        WHEN 'boolean' THEN len([f FOR f IN fields IF f = 'True'])
        ELSE list_sum([length(f) FOR f IN fields]) END, 0) AS value_sum
FROM typed
JOIN (SELECT table_name, sum(len(complete))::BIGINT AS table_rows FROM files GROUP BY 1) USING (table_name)
