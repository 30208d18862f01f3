SELECT _synced_at AS synced_at, product_id, product_name, category, price
FROM dimproduct
ORDER BY synced_at NULLS LAST
