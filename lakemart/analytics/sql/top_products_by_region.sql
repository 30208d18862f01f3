WITH totals AS (
    SELECT region, date_trunc('month', date)::DATE AS month_start, product_id,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM salesfact JOIN dimsalesperson USING (salesperson_id)
    WHERE product_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT region, month_start,
    row_number() OVER (PARTITION BY region, month_start ORDER BY total_amount DESC, product_id)::INT
        AS place,
    product_id, total_amount, total_quantity
FROM totals
QUALIFY place <= 5
