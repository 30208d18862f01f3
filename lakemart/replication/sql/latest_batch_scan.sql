WITH newest AS (
    SELECT file_path FROM (${replication.files})
    WHERE header IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT table_name, file_path, modified_at, row_key,
    max(row_key) OVER (PARTITION BY file_path) AS mark
FROM (${replication.records}) JOIN newest USING (file_path)
WHERE is_good
