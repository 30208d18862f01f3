WITH purchases AS (
    SELECT product_id, customer_id,
        date - lag(date) OVER (PARTITION BY product_id, customer_id ORDER BY date) AS days
    FROM salesfact
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL AND quantity > 0
    GROUP BY product_id, customer_id, date
)
SELECT product_id,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (days IS NOT NULL) AS repeat_buyers,
    count(days) AS intervals,
    avg(days) AS mean_days,
    median(days) AS median_days
FROM purchases
GROUP BY ALL
