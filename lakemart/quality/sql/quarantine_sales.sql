WITH judged AS (
    SELECT *, list_sort(
        ['not_null:' || name FOR name IN null_columns]
        || ['relationships:' || name FOR name IN orphan_columns]
        || if(count(sales_id) OVER (PARTITION BY sales_id) > 1, ['unique:sales_id'], [])
    ) AS faults
    FROM (${quality.faulty_sales})
)
SELECT _synced_at AS synced_at,
    sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
    if(len(faults) = 0, 'clean', 'quarantine') AS route,
    coalesce(array_to_string(faults, ','), '') AS reasons
FROM judged
