WITH sales AS (
    SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS pause
    FROM salesfact
    WHERE customer_id IS NOT NULL AND date IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY customer_id ORDER BY date) AS spell
    FROM sales
)
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS sales_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM spells
GROUP BY customer_id, spell
