WITH good AS (
    SELECT table_name, row_key, modified_at AS _landed_at
    FROM (${replication.records})
    WHERE is_good
),
seen AS (SELECT *, ${plans.first_run} AS first_run FROM good)
SELECT table_name, row_key, run_at AS ingestion_time FROM (${plans.carried})
