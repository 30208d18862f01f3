-- Of the rows in `seen` (table_name, row_key, first_run), those that runs by key mark carry.
WITH marks AS (
    SELECT table_name, run_at,
        max(row_key) FILTER (first_run < run_at) AS mark_before,
        max(row_key) AS mark_after
    FROM seen JOIN (${plans.runs}) ON first_run <= run_at
    GROUP BY ALL
)
SELECT seen.*, run_at
FROM seen JOIN marks USING (table_name)
WHERE first_run <= run_at
    AND mark_after IS NOT NULL
    AND (mark_before IS NULL OR row_key > mark_before)
