-- Each sale with the names of its null columns and of its keys that match nothing.
SELECT *,
    list_distinct([
        if(sales_id IS NULL, 'sales_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(salesperson_id IS NULL, 'salesperson_id', NULL),
        if(date IS NULL, 'date', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(total_amount IS NULL, 'total_amount', NULL)
    ]) AS null_columns,
    list_distinct([
        if(customer_id IS NOT NULL AND customers = 0, 'customer_id', NULL),
        if(product_id IS NOT NULL AND products = 0, 'product_id', NULL),
        if(salesperson_id IS NOT NULL AND sellers = 0, 'salesperson_id', NULL),
        if(date IS NOT NULL AND days = 0, 'date', NULL)
    ]) AS orphan_columns
FROM (${quality.matched_sales})
