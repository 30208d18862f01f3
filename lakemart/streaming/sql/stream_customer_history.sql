WITH steps AS (
    SELECT DISTINCT *, customer_id AS member_id, change_id AS step_order, _landed_at AS step_at
    FROM customer_feed
)
SELECT change_id, customer_id, customer_name, country, _synced_at AS valid_from, valid_to
FROM (${warehouse.versions})
