WITH file_counts AS (
    SELECT table_name, count(header) AS files_read, count(*) - count(header) AS files_skipped
    FROM (${replication.files})
    GROUP BY ALL
),
records AS (
    SELECT *, CASE table_name
        WHEN 'payments' THEN ['paid_on', 'amount', 'instalments', 'voucher']
        WHEN 'shipments' THEN ['shipped_at', 'parcels', 'weight_kg', 'express', 'country', 'depot']
        WHEN 'tickets' THEN ['opened_at', 'priority', 'subject', 'body']
        WHEN 'coupons' THEN ['code']
        WHEN 'depots.v2' THEN ['depot_name']
        ELSE [] END AS others
    FROM (${replication.records})
)
SELECT table_name, files_read, files_skipped,
    count(*) FILTER (NOT is_good) AS rows_rejected,
    count(*) FILTER (is_good) AS rows_written,
    count(DISTINCT row_key) AS distinct_keys,
    max(row_key) AS mark,
    coalesce(sum(
        (row_key IS NULL)::INT + len([name FOR name IN others IF cell[name] IS NULL])
    ) FILTER (is_good), 0)::BIGINT AS null_cells
FROM file_counts LEFT JOIN records USING (table_name)
GROUP BY table_name, files_read, files_skipped
