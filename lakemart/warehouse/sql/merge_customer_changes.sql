WITH states AS (
    SELECT run_at, customer_id, if(_deleted, NULL, {name: customer_name, country: country}) AS now
    FROM customer_feed JOIN (${plans.runs}) ON ${plans.first_run} <= run_at
    QUALIFY row_number() OVER (PARTITION BY customer_id, run_at ORDER BY change_id DESC) = 1
),
pairs AS (SELECT *, lag(now) OVER (PARTITION BY customer_id ORDER BY run_at) AS was FROM states)
SELECT run_at, customer_id,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS action,
    was.name AS old_name, was.country AS old_country,
    now.name AS new_name, now.country AS new_country
FROM pairs
WHERE was IS DISTINCT FROM now
