SELECT _synced_at AS synced_at, date, year, month, day
FROM dimdate
ORDER BY synced_at NULLS LAST
