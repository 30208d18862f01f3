WITH sales AS (
    SELECT *, date_trunc('month', date)::DATE AS sold_in FROM salesfact WHERE sales_id IS NOT NULL
),
closed AS (
    SELECT month_start, total_amount
    FROM sales JOIN (SELECT DISTINCT sales_id, sold_in AS month_start FROM sales) USING (sales_id)
    WHERE _landed_at < month_start + INTERVAL 1 MONTH
    QUALIFY sold_in = month_start
        AND row_number() OVER (
            PARTITION BY sales_id, month_start ORDER BY ${warehouse.best_first}) = 1
),
latest AS (
    SELECT sold_in, total_amount
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY ${warehouse.best_first}) = 1
)
SELECT month_start,
    count(*) FILTER (NOT is_final) AS closed_sales,
    coalesce(sum(total_amount) FILTER (NOT is_final), 0)::DECIMAL(28, 2) AS closed_amount,
    count(*) FILTER (is_final) AS final_sales,
    coalesce(sum(total_amount) FILTER (is_final), 0)::DECIMAL(28, 2) AS final_amount,
    (final_amount - closed_amount)::DECIMAL(28, 2) AS restated_amount
FROM (SELECT *, false AS is_final FROM closed UNION ALL SELECT *, true FROM latest)
WHERE month_start IS NOT NULL
GROUP BY month_start
