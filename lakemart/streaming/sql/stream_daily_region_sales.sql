WITH sales AS (
    SELECT region, date, coalesce(total_amount, 0) AS amount, unnest(range(7))::INT AS ahead
    FROM salesfact JOIN dimsalesperson USING (salesperson_id)
    WHERE date IS NOT NULL
)
SELECT region, date + ahead AS window_end,
    count(*) FILTER (ahead = 0) AS day_rows,
    sum(if(ahead = 0, amount, 0))::DECIMAL(28, 2) AS day_amount,
    count(*) AS week_rows,
    sum(amount)::DECIMAL(28, 2) AS week_amount
FROM sales
GROUP BY ALL
