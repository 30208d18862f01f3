WITH feed AS (SELECT *, customer_id AS member_id FROM customer_feed)
SELECT synced_at, customer_id, customer_name, country, scd_id, updated_at, valid_from, valid_to
FROM (${warehouse.snapshot_versions})
