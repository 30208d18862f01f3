WITH feed AS (SELECT *, salesperson_id AS member_id FROM salesperson_feed)
SELECT synced_at, salesperson_id, salesperson_name, region, scd_id, updated_at, valid_from, valid_to
FROM (${warehouse.snapshot_versions})
