SELECT DISTINCT row_key AS shipment_id,
    try_cast(cell['shipped_at'] AS TIMESTAMP) AS shipped_at,
    try_cast(cell['parcels'] AS INT) AS parcels,
    try_cast(cell['weight_kg'] AS DOUBLE) AS weight_kg,
    try_cast(cell['express'] AS BOOLEAN) AS express,
    cell['country'] AS country,
    cell['depot'] AS depot,
    file_path
FROM (${replication.records})
WHERE file_path LIKE 'shipments/%' AND row_key IS NOT NULL
QUALIFY rank() OVER (PARTITION BY row_key ORDER BY modified_at DESC, file_path DESC) = 1
