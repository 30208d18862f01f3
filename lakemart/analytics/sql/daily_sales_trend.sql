WITH sold AS (
    SELECT category AS sold_category, date AS sold_on, sum(total_amount) AS amount
    FROM salesfact JOIN dimproduct USING (product_id)
    GROUP BY ALL
),
wanted AS (
    SELECT category, unnest((SELECT list_distinct(list(date)) FROM dimdate)) AS date
    FROM (SELECT DISTINCT category FROM dimproduct)
)
SELECT category, date,
    coalesce(sum(amount) FILTER (date = sold_on), 0)::DECIMAL(28, 2) AS day_amount,
    coalesce(sum(amount) FILTER (date - sold_on < 7), 0)::DECIMAL(28, 2) AS amount_7d,
    coalesce(sum(amount) FILTER (date - sold_on < 28), 0)::DECIMAL(28, 2) AS amount_28d,
    coalesce(sum(amount) FILTER (date - sold_on = 364), 0)::DECIMAL(28, 2) AS amount_year_before
FROM wanted
LEFT JOIN sold
    ON category IS NOT DISTINCT FROM sold_category AND sold_on BETWEEN date - 364 AND date
GROUP BY ALL
