WITH totals AS (
    SELECT salesperson_id, date_trunc('month', date)::DATE AS month_start,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount,
        count(DISTINCT customer_id) AS customers
    FROM salesfact
    WHERE salesperson_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*,
    rank() OVER (PARTITION BY t.month_start ORDER BY t.total_amount DESC)::INT AS place,
    (t.total_amount - coalesce(earlier.total_amount, 0))::DECIMAL(28, 2) AS month_change,
    sum(t.total_amount) OVER (
        PARTITION BY t.salesperson_id, year(t.month_start) ORDER BY t.month_start
    )::DECIMAL(28, 2) AS year_to_date
FROM totals t
LEFT JOIN totals earlier
    ON earlier.salesperson_id = t.salesperson_id
    AND earlier.month_start + INTERVAL 1 MONTH = t.month_start
