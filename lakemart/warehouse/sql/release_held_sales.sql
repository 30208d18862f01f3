WITH changes AS (
    SELECT 'customer' AS kind, customer_id AS id, change_id, _deleted, _landed_at FROM customer_feed
    UNION ALL SELECT 'product', product_id, change_id, _deleted, _landed_at FROM product_feed
    UNION ALL SELECT 'salesperson', salesperson_id, change_id, _deleted, _landed_at FROM salesperson_feed
),
present AS MATERIALIZED (
    SELECT run_at, kind, id
    FROM changes JOIN (${plans.runs}) ON ${plans.first_run} <= run_at
    GROUP BY ALL
    HAVING NOT arg_max(_deleted, change_id)
),
sales AS MATERIALIZED (
    SELECT *, ${plans.first_run} AS first_seen_at, row_number() OVER () AS row_no FROM salesfact
),
tries AS (
    SELECT row_no, r.run_at,
        concat_ws(',',
            if(c.id IS NULL, 'customer', NULL),
            if(p.id IS NULL, 'product', NULL),
            if(s.id IS NULL, 'salesperson', NULL)) AS lacking
    FROM sales JOIN (${plans.runs}) r ON first_seen_at <= r.run_at
    LEFT JOIN present c ON c.run_at = r.run_at AND c.kind = 'customer' AND c.id = customer_id
    LEFT JOIN present p ON p.run_at = r.run_at AND p.kind = 'product' AND p.id = product_id
    LEFT JOIN present s ON s.run_at = r.run_at AND s.kind = 'salesperson' AND s.id = salesperson_id
),
outcomes AS (
    SELECT row_no, min(run_at) FILTER (lacking = '') AS released_at, arg_max(lacking, run_at) AS lacking
    FROM tries
    GROUP BY row_no
)
SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    first_seen_at, released_at, if(released_at IS NULL, lacking, NULL) AS waiting_for
FROM sales JOIN outcomes USING (row_no)
