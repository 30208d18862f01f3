WITH copied AS (SELECT max(sales_id) FROM salesfact WHERE _landed_at <= TIMESTAMP '2024-10-01')
SELECT * FROM salesfact WHERE (FROM copied) IS NULL OR sales_id > (FROM copied)
