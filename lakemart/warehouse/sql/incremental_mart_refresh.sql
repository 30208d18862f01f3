WITH fact AS (${warehouse.incremental_fact})
FROM (WITH salesfact AS (FROM fact) FROM (${warehouse.customer_monthly_purchases}))
