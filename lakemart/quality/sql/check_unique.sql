WITH keys (table_name, column_name, key_value) AS (
    SELECT 'salesfact', 'sales_id', sales_id::VARCHAR FROM salesfact
    UNION ALL SELECT 'dimcustomer', 'customer_id', customer_id::VARCHAR FROM dimcustomer
    UNION ALL SELECT 'dimproduct', 'product_id', product_id::VARCHAR FROM dimproduct
    UNION ALL SELECT 'dimsalesperson', 'salesperson_id', salesperson_id::VARCHAR FROM dimsalesperson
    UNION ALL SELECT 'dimdate', 'date', date::VARCHAR FROM dimdate
)
SELECT *, count(*) AS occurrences
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
