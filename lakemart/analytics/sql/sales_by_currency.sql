SELECT date_trunc('month', date)::DATE AS month_start, currency_code,
    count(*) AS sales_rows,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM salesfact
JOIN dimcustomer c USING (customer_id)
LEFT JOIN country_currency k ON lower(trim(c.country, ' ')) = lower(trim(k.country, ' '))
GROUP BY ALL
