WITH sales AS (
    SELECT *, epoch_us(_landed_at) - epoch_us(_synced_at) AS delay FROM (${quality.faulty_sales})
)
SELECT date_trunc('hour', _landed_at) AS hour_start,
    count(*) AS rows_landed,
    count(*) FILTER (len(null_columns) > 0) AS null_rows,
    count(*) FILTER (len(orphan_columns) > 0) AS orphan_rows,
    count(*) FILTER (delay > 3600e6 AND delay <= 86400e6) AS warn_rows,
    count(*) FILTER (delay > 86400e6 OR delay IS NULL) AS error_rows
FROM sales
GROUP BY ALL
