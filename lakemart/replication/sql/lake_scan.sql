WITH files AS (
    SELECT *, substr(file_stem, length(table_name) + 2) AS digits,
        if(starts_with(file_stem, table_name || '_') AND regexp_full_match(digits, '\d{14}'),
            try_strptime(digits, '%Y%m%d%H%M%S'), NULL) AS batch_at
    FROM (${replication.files})
)
SELECT file_path, file_stem, files.table_name,
    CASE WHEN file_stem = files.table_name THEN 'snapshot'
         WHEN batch_at IS NOT NULL THEN 'increment'
         ELSE 'other' END AS file_kind,
    batch_at, size_bytes,
    count(*) FILTER (is_good) AS good_records,
    count(*) FILTER (NOT is_good) AS bad_records,
    min(row_key) AS min_key,
    max(row_key) AS max_key
FROM files LEFT JOIN (${replication.records}) USING (file_path)
GROUP BY ALL
