WITH customers AS (
    SELECT customer_id,
        (DATE '2025-01-01' - max(date))::INT AS recency_days,
        count(DISTINCT date) AS purchase_days,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spent
    FROM salesfact
    WHERE customer_id IS NOT NULL AND date < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
