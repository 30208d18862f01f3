-- What the churn scores are judged against.
SELECT customer_id,
    (DATE '2024-10-01' - max(date) FILTER (date < DATE '2024-10-01'))::INT AS recency_days,
    NOT bool_or(date BETWEEN '2024-10-01' AND '2024-12-31') AS churned
FROM salesfact
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING recency_days IS NOT NULL
