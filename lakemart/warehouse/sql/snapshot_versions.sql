-- The versions that snapshots of `feed`, which has a member_id, open at the three replayed runs.
WITH steps AS (
    SELECT feed.*, run_no AS step_order, run_at AS step_at
    FROM feed JOIN (${plans.runs}) ON ${plans.first_run} <= run_at
    QUALIFY row_number() OVER (PARTITION BY member_id, run_no ORDER BY change_id DESC) = 1
)
SELECT *, _synced_at AS synced_at, _synced_at AS updated_at, _synced_at AS valid_from,
    md5(concat(member_id, '|', _synced_at)) AS scd_id
FROM (${warehouse.versions})
