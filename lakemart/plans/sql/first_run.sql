-- The first of the three replayed runs to see a row.
CASE WHEN _landed_at <= TIMESTAMP '2024-07-01' THEN TIMESTAMP '2024-07-01'
     WHEN _landed_at <= TIMESTAMP '2024-10-01' THEN TIMESTAMP '2024-10-01'
     ELSE TIMESTAMP '2025-01-01' END
