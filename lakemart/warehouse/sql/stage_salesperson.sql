SELECT _synced_at AS synced_at, salesperson_id, salesperson_name, region
FROM dimsalesperson
ORDER BY synced_at NULLS LAST
