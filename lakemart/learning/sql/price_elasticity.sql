WITH points AS (
    SELECT product_id, quantity, ln(total_amount::DOUBLE / quantity) AS x, ln(quantity) AS y
    FROM salesfact
    WHERE product_id IS NOT NULL AND quantity > 0 AND total_amount > 0
)
SELECT product_id, count(*) AS sales_rows, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept, corr(y, x) ** 2 AS r_squared
FROM points
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT quantity) > 1 AND stddev_pop(x) > 0.01
