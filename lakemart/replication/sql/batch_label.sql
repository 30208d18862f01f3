WITH landed AS (
    SELECT table_name,
        _landed_at::DATE + (_landed_at::TIME > TIME '06:00')::INT + TIME '06:00' AS run_at
    FROM (${plans.deliveries})
)
SELECT table_name, run_at, count(*) AS rows_landed,
    table_name || strftime(run_at, '_%Y%m%d%H%M%S') AS batch_label
FROM landed
GROUP BY table_name, run_at
