WITH sources (table_name, last_synced_at) AS (
    SELECT 'salesfact', max(_synced_at) FROM salesfact
    UNION ALL SELECT 'dimcustomer', max(_synced_at) FROM dimcustomer
    UNION ALL SELECT 'dimproduct', max(_synced_at) FROM dimproduct
    UNION ALL SELECT 'dimsalesperson', max(_synced_at) FROM dimsalesperson
    UNION ALL SELECT 'dimdate', max(_synced_at) FROM dimdate
)
SELECT *, epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_synced_at) AS age_micros,
    CASE WHEN age_micros <= 3600e6 THEN 'pass'
         WHEN age_micros <= 86400e6 THEN 'warn'
         ELSE 'error' END AS status
FROM sources
