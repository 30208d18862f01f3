WITH seen AS (SELECT *, ${plans.first_run} AS first_run FROM salesfact WHERE sales_id IS NOT NULL)
SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    _synced_at AS synced_at,
    min(first_run) OVER (PARTITION BY sales_id) AS inserted_at,
    first_run AS updated_at
FROM seen
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY ${warehouse.best_first}) = 1
