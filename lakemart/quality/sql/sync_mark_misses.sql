WITH seen AS (
    SELECT *, (_landed_at::DATE + (_landed_at::TIME > TIME '00:00')::INT)::TIMESTAMP AS run_at
    FROM salesfact
),
marked AS (
    SELECT *,
        max(_synced_at) OVER (
            ORDER BY run_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
        mark IS NULL OR coalesce(_synced_at > mark, false) AS loaded
    FROM seen
)
SELECT run_at, mark,
    count(*) FILTER (loaded) AS rows_loaded,
    count(*) FILTER (_synced_at = mark) AS missed_ties,
    count(*) FILTER (_synced_at < mark) AS missed_older,
    count(*) FILTER (NOT loaded AND _synced_at IS NULL) AS missed_unstamped,
    coalesce(sum(total_amount) FILTER (NOT loaded), 0)::DECIMAL(28, 2) AS missed_amount
FROM marked
GROUP BY ALL
