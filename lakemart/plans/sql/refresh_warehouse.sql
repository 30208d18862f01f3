WITH fact AS (${warehouse.incremental_fact}),
failed AS (
    WITH salesfact AS (FROM fact)
    SELECT table_name FROM (${quality.quality_report}) WHERE status = 'fail'
),
objects (object_name, row_count, own_table, inputs) AS (
    SELECT 'country_currency', count(*), NULL, [] FROM country_currency
    UNION ALL SELECT 'dim_customer', count(*), 'dimcustomer', [] FROM dimcustomer
    UNION ALL SELECT 'dim_product', count(*), 'dimproduct', [] FROM dimproduct
    UNION ALL SELECT 'dim_salesperson', count(*), 'dimsalesperson', [] FROM dimsalesperson
    UNION ALL SELECT 'dim_date', count(*), 'dimdate', [] FROM dimdate
    UNION ALL SELECT 'factsales', count(*), 'salesfact', [] FROM fact
    UNION ALL SELECT 'scd_dimcustomer', count(*), NULL, [] FROM (${warehouse.scd2_customer})
    UNION ALL SELECT 'scd_dimproduct', count(*), NULL, [] FROM (${warehouse.scd2_product})
    UNION ALL SELECT 'scd_dimsalesperson', count(*), NULL, [] FROM (${warehouse.scd2_salesperson})
    UNION ALL (
        WITH salesfact AS (FROM fact)
        SELECT 'customer_monthly_purchases', count(*), NULL,
            ['salesfact', 'dimcustomer', 'dimproduct', 'dimdate']
        FROM (${warehouse.customer_monthly_purchases})
        UNION ALL
        SELECT 'salesperson_product_sales', count(*), NULL,
            ['salesfact', 'dimcustomer', 'dimproduct', 'dimsalesperson', 'dimdate']
        FROM (${warehouse.salesperson_product_sales})
    )
)
SELECT object_name, row_count,
    (SELECT count(*)::INT FROM failed WHERE table_name = own_table) AS failed_checks,
    NOT EXISTS (FROM failed WHERE list_contains(inputs, table_name)) AS published
FROM objects
