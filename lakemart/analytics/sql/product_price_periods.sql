WITH changes AS (
    SELECT *, lead(_synced_at) OVER in_order AS next_stamp,
        lead(_deleted) OVER in_order AS next_deletes,
        lag((_deleted, price)) OVER in_order IS DISTINCT FROM (_deleted, price) AS begins
    FROM (SELECT DISTINCT * FROM product_feed)
    WINDOW in_order AS (PARTITION BY product_id ORDER BY change_id)
),
runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY product_id ORDER BY change_id) AS run FROM changes
)
SELECT product_id, min(change_id) AS first_change_id, price, count(*) AS changes,
    first(_synced_at ORDER BY change_id) AS valid_from,
    last(next_stamp ORDER BY change_id) AS valid_to,
    CASE last(next_deletes ORDER BY change_id) WHEN true THEN 'delete' WHEN false THEN 'reprice' END
        AS ended_by,
    lag(price) OVER (PARTITION BY product_id ORDER BY run) AS previous_price
FROM runs
WHERE NOT _deleted
GROUP BY product_id, run, price
