WITH sales AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM salesfact
    WHERE customer_id IS NOT NULL AND date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
