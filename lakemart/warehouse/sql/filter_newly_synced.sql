WITH mark AS (SELECT max(_synced_at) FROM salesfact WHERE _landed_at <= TIMESTAMP '2024-10-01')
SELECT * FROM (${warehouse.stage_sales}) WHERE (FROM mark) IS NULL OR synced_at > (FROM mark)
