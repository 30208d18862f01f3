WITH rules (table_name, warn_hours, error_hours) AS (
    VALUES ('salesfact', 1, 24), ('customer_feed', 1, 24), ('product_feed', 1, 24),
        ('salesperson_feed', 24, 72), ('lake_files', 24, 48), ('api_payloads', 1, NULL)
),
stamps (table_name, seen_at, stamp) AS (
    SELECT 'salesfact', _landed_at, _synced_at FROM salesfact
    UNION SELECT 'customer_feed', _landed_at, _synced_at FROM customer_feed
    UNION SELECT 'product_feed', _landed_at, _synced_at FROM product_feed
    UNION SELECT 'salesperson_feed', _landed_at, _landed_at FROM salesperson_feed
    UNION SELECT 'lake_files', modified_at, modified_at FROM lake_files
    UNION SELECT 'api_payloads', fetched_at, fetched_at FROM api_payloads
),
checks AS (
    SELECT *, unnest(
        generate_series(TIMESTAMP '2023-01-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00', INTERVAL 1 DAY)
    ) AS checked_at
    FROM rules
)
SELECT checked_at, c.table_name,
    max(stamp) AS last_loaded_at,
    epoch_us(checked_at) - epoch_us(last_loaded_at) AS age_micros,
    CASE WHEN age_micros IS NULL OR age_micros > error_hours * 3600000000 THEN 'error'
         WHEN age_micros > warn_hours * 3600000000 THEN 'warn'
         ELSE 'pass' END AS status
FROM checks c LEFT JOIN stamps s ON s.table_name = c.table_name AND seen_at <= checked_at
GROUP BY checked_at, c.table_name, warn_hours, error_hours
