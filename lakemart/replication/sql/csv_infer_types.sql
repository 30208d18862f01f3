WITH file_columns AS (
    SELECT table_name, records, len(header) AS width,
        unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM (${replication.files})
),
taken AS (
    SELECT table_name, column_name,
        [r[place] FOR r IN records[2:] IF len(r) = width AND r[place] <> ''] AS fields
    FROM file_columns
)
SELECT table_name, column_name,
    CASE WHEN len(fields) = 0 THEN 'empty'
         WHEN list_bool_and([regexp_full_match(f, '-?\d{1,18}') FOR f IN fields]) THEN 'bigint'
         WHEN list_bool_and([regexp_full_match(f, '-?\d+(\.\d+)?') FOR f IN fields]) THEN 'double'
         WHEN list_bool_and([regexp_full_match(f, 'True|False') FOR f IN fields]) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(*) AS files,
    sum(len(fields))::BIGINT AS field_count
FROM taken
GROUP BY 1, 2, 3
