SELECT 'salesfact' AS table_name, unnest(null_columns) AS column_name, _synced_at AS synced_at,
    sales_id, NULL::VARCHAR AS member_name
FROM (${quality.faulty_sales})
UNION ALL SELECT 'dimcustomer', 'customer_id', _synced_at, NULL, customer_name
    FROM dimcustomer WHERE customer_id IS NULL
UNION ALL SELECT 'dimproduct', 'product_id', _synced_at, NULL, product_name
    FROM dimproduct WHERE product_id IS NULL
UNION ALL SELECT 'dimsalesperson', 'salesperson_id', _synced_at, NULL, salesperson_name
    FROM dimsalesperson WHERE salesperson_id IS NULL
UNION ALL SELECT 'dimdate', 'date', _synced_at, NULL, NULL FROM dimdate WHERE date IS NULL
