SELECT grouping(year, region, category, country)::INT AS rolled_up, year, region, category, country,
    count(*) AS sales_rows,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, year(date)::INT AS year FROM salesfact)
JOIN dimsalesperson USING (salesperson_id)
JOIN dimproduct USING (product_id)
JOIN dimcustomer USING (customer_id)
GROUP BY CUBE (year, region, category, country)
HAVING count(*) > 0
