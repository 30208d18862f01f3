WITH holders (table_name, member_id, member_name) AS (
    SELECT 'dimcustomer', customer_id, customer_name FROM dimcustomer
    UNION SELECT 'dimproduct', product_id, product_name FROM dimproduct
    UNION SELECT 'dimsalesperson', salesperson_id, salesperson_name FROM dimsalesperson
),
sales AS (
    SELECT unnest(['dimcustomer', 'dimproduct', 'dimsalesperson']) AS table_name,
        unnest([customer_id, product_id, salesperson_id]) AS member_id,
        coalesce(total_amount, 0) AS amount
    FROM salesfact
)
SELECT table_name, member_name,
    count(DISTINCT member_id) AS member_count,
    min(member_id) AS lowest_id,
    count(amount) AS sales_rows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM holders LEFT JOIN sales USING (table_name, member_id)
GROUP BY ALL
HAVING member_count > 1
