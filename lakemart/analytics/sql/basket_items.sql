-- The distinct products of each numbered basket.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, salesperson_id, date) AS basket, product_id
FROM salesfact
WHERE customer_id NOTNULL AND salesperson_id NOTNULL AND date NOTNULL AND product_id NOTNULL
