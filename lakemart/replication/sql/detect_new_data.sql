WITH deliveries AS (${plans.deliveries}),
marks AS (
    SELECT table_name, mark AS upstream_mark,
        max(row_key) FILTER (_landed_at <= TIMESTAMP '2024-12-31 06:00') AS downstream_mark
    FROM (${replication.high_water_mark}) LEFT JOIN deliveries USING (table_name)
    GROUP BY ALL
)
SELECT table_name, upstream_mark, downstream_mark,
    upstream_mark IS NOT NULL AND coalesce(downstream_mark < upstream_mark, true) AS has_new_data,
    count(*) FILTER (
        upstream_mark IS NOT NULL AND (downstream_mark IS NULL OR row_key > downstream_mark)
    ) AS pending_rows
FROM marks LEFT JOIN deliveries USING (table_name)
GROUP BY table_name, upstream_mark, downstream_mark
