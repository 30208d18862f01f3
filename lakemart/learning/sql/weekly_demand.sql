-- What the forecast is judged against: each week's demand and that of the last known week.
WITH sold AS (
    SELECT product_id, date_trunc('week', date)::DATE AS monday, quantity
    FROM salesfact
    WHERE product_id IS NOT NULL AND quantity > 0
),
wanted AS (
    SELECT DISTINCT product_id, DATE '2024-12-02' + unnest([0, 7, 14, 21]) AS week_start
    FROM sold
    WHERE monday < DATE '2024-12-02'
)
SELECT product_id, week_start,
    coalesce(sum(quantity) FILTER (monday = week_start), 0)::BIGINT AS actual_quantity,
    coalesce(sum(quantity) FILTER (monday = DATE '2024-11-25'), 0)::BIGINT AS last_known
FROM wanted JOIN sold USING (product_id)
GROUP BY ALL
