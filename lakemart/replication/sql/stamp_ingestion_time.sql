SELECT *, TIMESTAMP '2025-01-01 06:00' AS ingestion_time FROM salesfact
