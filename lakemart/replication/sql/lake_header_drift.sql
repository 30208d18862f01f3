WITH pairs AS (
    SELECT file_path, table_name, header,
        lag(file_path) OVER by_age AS previous_path, lag(header) OVER by_age AS previous
    FROM (${replication.files})
    WHERE header IS NOT NULL
    WINDOW by_age AS (PARTITION BY table_name ORDER BY modified_at, file_path)
)
SELECT file_path, table_name, previous_path,
    coalesce(array_to_string(
        list_sort([n FOR n IN header IF NOT list_contains(previous, n)]), ','
    ), '') AS added_columns,
    coalesce(array_to_string(
        list_sort([n FOR n IN previous IF NOT list_contains(header, n)]), ','
    ), '') AS removed_columns,
    [n FOR n IN header IF list_contains(previous, n)]
        <> [n FOR n IN previous IF list_contains(header, n)] AS reordered
FROM pairs
WHERE header <> previous
