WITH RECURSIVE items AS MATERIALIZED (${analytics.basket_items}),
needed AS MATERIALIZED (SELECT greatest(3, max(basket) / 50000) FROM items),
held (basket, products) AS (
    SELECT basket, [product_id] FROM items
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM held JOIN items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM needed)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS baskets
FROM held
WHERE len(products) > 1
GROUP BY products
