SELECT table_name,
    lag(row_key) OVER (PARTITION BY table_name ORDER BY row_key) + 1 AS gap_start,
    row_key - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_keys
FROM (SELECT DISTINCT table_name, row_key FROM (${plans.deliveries}) WHERE row_key IS NOT NULL)
QUALIFY missing_keys > 0
