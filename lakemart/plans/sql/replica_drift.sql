-- Compares whole rows, where the job compares checksums.
WITH source AS (SELECT *, sales_id & -65536 AS first_key FROM salesfact),
replica AS MATERIALIZED (
    SELECT * EXCLUDE (ingestion_time), sales_id & -65536 AS first_key FROM (${plans.sync_database})
),
drifted AS (
    SELECT first_key FROM (FROM source EXCEPT ALL FROM replica)
    UNION SELECT first_key FROM (FROM replica EXCEPT ALL FROM source)
)
SELECT first_key, first_key + 65535 AS last_key,
    (SELECT count(*) FROM source WHERE first_key IS NOT DISTINCT FROM d.first_key) AS source_rows,
    (SELECT count(*) FROM replica WHERE first_key IS NOT DISTINCT FROM d.first_key) AS replica_rows
FROM drifted d
