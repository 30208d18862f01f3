-- Compares whole rows, where the job compares checksums.
WITH synced AS MATERIALIZED (${plans.sync_database}),
replica AS (SELECT struct_pack(*COLUMNS(* EXCLUDE (ingestion_time))) AS sale, ingestion_time FROM synced),
source AS (SELECT struct_pack(*COLUMNS(*)) AS sale FROM salesfact WHERE EXISTS (FROM synced)),
differing AS (
    (FROM source EXCEPT ALL SELECT sale FROM replica)
    UNION (SELECT sale FROM replica EXCEPT ALL FROM source)
)
SELECT unnest(r.sale), ingestion_time
FROM replica r ANTI JOIN differing d ON r.sale IS NOT DISTINCT FROM d.sale
UNION ALL
SELECT unnest(s.sale), TIMESTAMP '2025-01-01 06:00:00'
FROM source s SEMI JOIN differing d ON s.sale IS NOT DISTINCT FROM d.sale
