WITH syncs AS (
    SELECT table_name,
        lag(_synced_at) OVER (PARTITION BY table_name ORDER BY _synced_at) AS gap_start,
        _synced_at AS gap_end,
        count(*) AS rows_at_end
    FROM (${plans.deliveries})
    WHERE _synced_at IS NOT NULL
    GROUP BY table_name, _synced_at
)
SELECT table_name, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros,
    if(gap_micros > 86400e6, 'error', 'warn') AS status, rows_at_end
FROM syncs
WHERE gap_micros > 3600e6
