WITH feed AS (SELECT *, product_id AS member_id FROM product_feed)
SELECT synced_at, product_id, product_name, category, price,
    scd_id, updated_at, valid_from, valid_to
FROM (${warehouse.snapshot_versions})
