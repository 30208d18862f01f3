WITH known (dimension, member_id, known_at) AS (
    SELECT 'customer', customer_id, min(_landed_at) FROM customer_feed WHERE NOT _deleted GROUP BY 2
    UNION ALL
    SELECT 'product', product_id, min(_landed_at) FROM product_feed WHERE NOT _deleted GROUP BY 2
    UNION ALL
    SELECT 'salesperson', salesperson_id, min(_landed_at)
    FROM salesperson_feed WHERE NOT _deleted GROUP BY 2
),
sales AS (
    SELECT unnest(['customer', 'product', 'salesperson']) AS dimension,
        unnest([customer_id, product_id, salesperson_id]) AS member_id, total_amount, _landed_at
    FROM salesfact
)
SELECT dimension, member_id, known_at,
    min(_landed_at) AS first_sale_landed_at,
    count(*) AS early_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS early_amount
FROM sales LEFT JOIN known USING (dimension, member_id)
WHERE member_id IS NOT NULL AND (known_at IS NULL OR _landed_at < known_at)
GROUP BY ALL
