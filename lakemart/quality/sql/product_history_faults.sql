WITH versions AS MATERIALIZED (
    SELECT *, coalesce(valid_to, TIMESTAMP 'infinity') AS ends_at
    FROM (${warehouse.scd2_daily_backfill})
)
SELECT product_id, valid_from, valid_to, 'no_start' AS fault FROM versions WHERE valid_from IS NULL
UNION ALL
SELECT product_id, valid_from, valid_to, 'ends_before_start' FROM versions
WHERE valid_to < valid_from
UNION ALL
SELECT product_id, valid_from, valid_to, 'overlap' FROM versions v
WHERE valid_from < ends_at AND EXISTS (
    FROM versions e
    WHERE e.product_id = v.product_id
        AND e.valid_from <= v.valid_from AND v.valid_from < e.ends_at
        AND (e.valid_from, e.ends_at, e.opened_at) < (v.valid_from, v.ends_at, v.opened_at)
)
