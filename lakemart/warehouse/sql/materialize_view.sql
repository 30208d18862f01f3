SELECT 'staged_salesfact' AS table_name, count(*) AS row_count FROM salesfact
UNION ALL SELECT 'staged_dimcustomer', count(*) FROM dimcustomer
UNION ALL SELECT 'staged_dimproduct', count(*) FROM dimproduct
UNION ALL SELECT 'staged_dimsalesperson', count(*) FROM dimsalesperson
UNION ALL SELECT 'staged_dimdate', count(*) FROM dimdate
UNION ALL
SELECT 'customer_monthly_purchases', count(*) FROM (${warehouse.customer_monthly_purchases})
UNION ALL
SELECT 'salesperson_product_sales', count(*) FROM (${warehouse.salesperson_product_sales})
