-- Walks through each member's `steps` (member_id, step_order, step_at, _synced_at, _deleted) one
-- at a time, and returns those that open a version, with how it ends.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY step_order) AS step FROM steps
),
walk (member_id, step, opens, is_open, open_stamp) AS (
    SELECT member_id, step, NOT _deleted, NOT _deleted, _synced_at FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.member_id, n.step,
        NOT _deleted AND (NOT is_open OR coalesce(_synced_at > open_stamp, false)) AS opens_now,
        NOT _deleted,
        if(opens_now, _synced_at, open_stamp)
    FROM walk JOIN numbered n ON n.member_id = walk.member_id AND n.step = walk.step + 1
)
SELECT numbered.*,
    lead(if(_deleted, step_at, _synced_at)) OVER events AS valid_to,
    lead(if(_deleted, 'delete', 'update')) OVER events AS closed_by
FROM numbered JOIN walk USING (member_id, step)
WHERE opens OR _deleted
WINDOW events AS (PARTITION BY member_id ORDER BY step)
QUALIFY opens
