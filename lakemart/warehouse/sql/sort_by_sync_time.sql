SELECT 'salesfact' AS table_name, _synced_at AS synced_at, sales_id::VARCHAR AS key_value
FROM salesfact
UNION ALL SELECT 'dimcustomer', _synced_at, customer_id::VARCHAR FROM dimcustomer
UNION ALL SELECT 'dimproduct', _synced_at, product_id::VARCHAR FROM dimproduct
UNION ALL SELECT 'dimsalesperson', _synced_at, salesperson_id::VARCHAR FROM dimsalesperson
UNION ALL SELECT 'dimdate', _synced_at, date::VARCHAR FROM dimdate
ORDER BY synced_at NULLS LAST, table_name, key_value NULLS LAST
