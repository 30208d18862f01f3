-- The three replayed runs.
SELECT * FROM (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-10-01'), (3, TIMESTAMP '2025-01-01')
) AS runs (run_no, run_at)
