SELECT 'dim_customer' AS table_name, _synced_at AS synced_at,
    customer_id AS member_id, customer_name AS member_name, country AS attribute
FROM dimcustomer
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, _synced_at AS synced_at,
    product_id AS member_id, product_name AS member_name, category AS attribute, price
FROM dimproduct
UNION ALL BY NAME
SELECT 'dim_salesperson' AS table_name, _synced_at AS synced_at,
    salesperson_id AS member_id, salesperson_name AS member_name, region AS attribute
FROM dimsalesperson
UNION ALL BY NAME
SELECT 'dim_date' AS table_name, _synced_at AS synced_at, date, year, month, day FROM dimdate
