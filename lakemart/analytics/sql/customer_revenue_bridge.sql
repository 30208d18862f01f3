WITH active AS (
    SELECT customer_id, date_trunc('month', date)::DATE AS month_start,
        coalesce(sum(total_amount), 0) AS spend
    FROM salesfact
    WHERE customer_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spend AS spend_before
    FROM active
),
movements AS (
    SELECT month_start, coalesce(spend, 0) - coalesce(spend_before, 0) AS change,
        CASE WHEN spend IS NULL THEN 'lost'
             WHEN month_start = min(month_start) OVER (PARTITION BY customer_id) THEN 'new'
             WHEN spend_before IS NULL THEN 'returned'
             WHEN spend > spend_before THEN 'grown'
             WHEN spend < spend_before THEN 'shrunk'
             ELSE 'flat' END AS movement
    FROM active FULL JOIN earlier USING (customer_id, month_start)
)
SELECT month_start, movement, count(*) AS customers, sum(change)::DECIMAL(28, 2) AS amount_change
FROM movements
GROUP BY ALL
