WITH months AS (
    SELECT unnest(generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
        AS month_start
),
present AS (
    SELECT month_start, customer_id, [country] AS place, true AS is_there
    FROM months JOIN customer_feed ON _landed_at < month_start + INTERVAL 1 MONTH
    QUALIFY NOT _deleted
        AND row_number() OVER (PARTITION BY month_start, customer_id ORDER BY change_id DESC) = 1
),
earlier AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, customer_id, place,
        true AS was_there
    FROM present
)
SELECT month_start, place[1] AS country,
    count(is_there) AS customers,
    count(*) - count(was_there) AS gained,
    count(*) - count(is_there) AS lost
FROM present FULL JOIN earlier USING (month_start, customer_id, place)
WHERE month_start BETWEEN '2023-01-01' AND '2024-12-01'
GROUP BY ALL
