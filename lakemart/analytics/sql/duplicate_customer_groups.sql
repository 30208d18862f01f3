WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id,
        regexp_replace(lower(trim(customer_name, ' ')), ' +', ' ', 'g') AS name,
        regexp_replace(lower(trim(country, ' ')), ' +', ' ', 'g') AS place
    FROM customer_feed
    WHERE NOT _deleted AND name <> '' AND place <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS neighbour
    FROM identities a JOIN identities b USING (name, place)
),
chains (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM customer_feed
    UNION
    SELECT customer_id, neighbour FROM chains JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM chains GROUP BY ALL
