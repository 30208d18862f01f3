-- The twelve published objects, once the fact has been upserted with all of `salesfact`.
WITH fact AS MATERIALIZED (${warehouse.incremental_fact})
SELECT 'src_factsales' AS object_name, count(*) AS row_count, max(_synced_at) AS last_synced_at,
    sum(total_amount) AS total_amount
FROM salesfact
UNION ALL SELECT 'factsales', count(*), max(synced_at), sum(total_amount) FROM fact
UNION ALL SELECT unnest(['src_dimcustomer', 'dim_customer']), count(*), max(_synced_at), NULL FROM dimcustomer
UNION ALL SELECT unnest(['src_dimproduct', 'dim_product']), count(*), max(_synced_at), NULL FROM dimproduct
UNION ALL SELECT unnest(['src_dimdate', 'dim_date']), count(*), max(_synced_at), NULL FROM dimdate
UNION ALL
SELECT unnest(['src_dimsalesperson', 'dim_salesperson']), count(*), max(_synced_at), NULL
FROM dimsalesperson
UNION ALL (
    WITH salesfact AS (FROM fact)
    SELECT 'customer_monthly_purchases', count(*), NULL, sum(total_spent)
    FROM (${warehouse.customer_monthly_purchases})
    UNION ALL
    SELECT 'salesperson_product_sales', count(*), NULL, sum(total_sales_amount)
    FROM (${warehouse.salesperson_product_sales})
)
