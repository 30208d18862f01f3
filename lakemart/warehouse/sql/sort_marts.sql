SELECT *, row_number() OVER (ORDER BY customer_name, year, month, product_name) AS line_no
FROM (${warehouse.customer_monthly_purchases})
