WITH dated AS (
    SELECT file_path, table_name, modified_at,
        modified_at::DATE + (modified_at::TIME > TIME '06:00')::INT + TIME '06:00' AS run_at
    FROM (${replication.files})
    WHERE header IS NOT NULL
),
chosen AS (
    SELECT file_path, table_name, run_at, first_value(file_path) OVER (
        PARTITION BY table_name, run_at ORDER BY modified_at DESC, file_path DESC) AS read_instead
    FROM dated
),
good AS (SELECT file_path, row_key, is_good FROM (${replication.records}) WHERE is_good),
loaded AS (
    SELECT DISTINCT table_name, row_key, true AS is_loaded
    FROM good JOIN chosen USING (file_path)
    WHERE file_path = read_instead
)
SELECT file_path, table_name, run_at, read_instead,
    count(is_good) AS good_records,
    count(DISTINCT row_key) FILTER (is_loaded IS NULL) AS lost_keys
FROM chosen LEFT JOIN good USING (file_path) LEFT JOIN loaded USING (table_name, row_key)
WHERE file_path <> read_instead
GROUP BY ALL
