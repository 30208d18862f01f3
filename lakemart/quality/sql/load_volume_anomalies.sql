WITH counts AS (SELECT _landed_at::DATE AS load_date, count(*) AS landed FROM salesfact GROUP BY 1),
days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM counts
),
figures AS (
    SELECT load_date, coalesce(landed, 0) AS rows_landed,
        if(count(*) OVER baseline = 28, median(coalesce(landed, 0)) OVER baseline, NULL)
            AS usual_rows
    FROM days LEFT JOIN counts USING (load_date)
    WINDOW baseline AS (ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE WHEN usual_rows IS NULL THEN 'unknown'
         WHEN rows_landed > 2 * usual_rows THEN 'high'
         WHEN rows_landed < usual_rows / 4 THEN 'low'
         ELSE 'normal' END AS status
FROM figures
