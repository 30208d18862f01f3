WITH sales AS (${quality.faulty_sales}),
repeats AS (${quality.check_unique}),
keys (table_name, column_name, nulls) AS (
    SELECT 'salesfact', 'sales_id', count(*) - count(sales_id) FROM salesfact
    UNION ALL SELECT 'dimcustomer', 'customer_id', count(*) - count(customer_id) FROM dimcustomer
    UNION ALL SELECT 'dimproduct', 'product_id', count(*) - count(product_id) FROM dimproduct
    UNION ALL SELECT 'dimsalesperson', 'salesperson_id', count(*) - count(salesperson_id)
        FROM dimsalesperson
    UNION ALL SELECT 'dimdate', 'date', count(*) - count(date) FROM dimdate
),
results AS (
    SELECT table_name, column_name, 'not_null' AS check_name, nulls AS failures FROM keys
    UNION ALL
    SELECT table_name, column_name, 'unique',
        (SELECT count(*) FROM repeats WHERE repeats.table_name = keys.table_name)
    FROM keys
    UNION ALL
    SELECT 'salesfact', name, 'not_null',
        (SELECT count(*) FROM sales WHERE list_contains(null_columns, name))
    FROM unnest(['customer_id', 'product_id', 'salesperson_id', 'date', 'quantity', 'total_amount'])
        AS checked (name)
    UNION ALL
    SELECT 'salesfact', name, 'relationships',
        (SELECT count(*) FROM sales WHERE list_contains(orphan_columns, name))
    FROM unnest(['customer_id', 'product_id', 'salesperson_id', 'date']) AS checked (name)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
