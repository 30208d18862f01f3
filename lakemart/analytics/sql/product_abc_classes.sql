WITH totals AS (
    SELECT product_id, sum(total_amount)::DECIMAL(28, 2) AS amount
    FROM salesfact
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS grand_total
    FROM totals
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount AS total_amount, place, so_far::DOUBLE / grand_total AS cumulative_share,
    CASE WHEN (so_far - amount) * 100 < grand_total * 80 THEN 'A'
         WHEN (so_far - amount) * 100 < grand_total * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM ranked
