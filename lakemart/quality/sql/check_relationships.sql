WITH orphans AS (SELECT *, unnest(orphan_columns) AS column_name FROM (${quality.faulty_sales}))
SELECT column_name,
    'dim' || replace(column_name, '_id', '') AS parent_table,
    CASE column_name
        WHEN 'customer_id' THEN customer_id::VARCHAR
        WHEN 'product_id' THEN product_id::VARCHAR
        WHEN 'salesperson_id' THEN salesperson_id::VARCHAR
        ELSE date::VARCHAR END AS missing_value,
    sales_id, _synced_at AS synced_at
FROM orphans
