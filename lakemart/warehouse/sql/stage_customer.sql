SELECT _synced_at AS synced_at, customer_id, customer_name, country
FROM dimcustomer
ORDER BY synced_at NULLS LAST
