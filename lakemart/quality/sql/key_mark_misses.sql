WITH seen AS (
    SELECT *, _landed_at::DATE + (_landed_at::TIME > TIME '06:00')::INT + TIME '06:00' AS run_at
    FROM salesfact
)
SELECT sales_id, total_amount, _landed_at AS landed_at, run_at,
    max(sales_id) OVER (
        ORDER BY run_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
    CASE WHEN sales_id IS NULL THEN 'null_key'
         WHEN min(run_at) OVER (PARTITION BY sales_id) < run_at THEN 'known_key'
         ELSE 'late_key' END AS reason
FROM seen
QUALIFY mark IS NOT NULL AND (sales_id IS NULL OR sales_id <= mark)
