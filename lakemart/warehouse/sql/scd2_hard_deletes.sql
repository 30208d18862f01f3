SELECT customer_id, count(*) AS versions, max(valid_to) AS closed_at
FROM (${warehouse.scd2_customer})
GROUP BY customer_id
HAVING count(valid_to) = count(*)
