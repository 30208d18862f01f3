WITH sales AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
        coalesce(total_amount, 0)::DECIMAL(28, 2) AS amount,
        customers * products * sellers * days AS factor
    FROM (${quality.matched_sales})
)
SELECT month_start,
    count(*) AS fact_rows,
    sum(amount)::DECIMAL(28, 2) AS fact_amount,
    count(*) FILTER (factor = 0) AS dropped_rows,
    sum(if(factor = 0, amount, 0))::DECIMAL(28, 2) AS dropped_amount,
    sum(greatest(factor - 1, 0))::BIGINT AS extra_rows,
    sum(greatest(factor - 1, 0) * amount)::DECIMAL(28, 2) AS extra_amount,
    sum(factor * amount)::DECIMAL(28, 2) AS mart_amount
FROM sales
GROUP BY ALL
