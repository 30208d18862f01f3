SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    customer_name, country, product_name, category, price,
    year(date)::INT AS year, month(date)::INT AS month
FROM salesfact
JOIN dimcustomer USING (customer_id)
JOIN dimproduct USING (product_id)
JOIN dimdate USING (date)
