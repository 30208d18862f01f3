-- Each sale with the number of dimension rows that match each of its keys.
SELECT *,
    (SELECT count(*) FROM dimcustomer d WHERE d.customer_id = s.customer_id) AS customers,
    (SELECT count(*) FROM dimproduct d WHERE d.product_id = s.product_id) AS products,
    (SELECT count(*) FROM dimsalesperson d WHERE d.salesperson_id = s.salesperson_id) AS sellers,
    (SELECT count(*) FROM dimdate d WHERE d.date = s.date) AS days
FROM salesfact s
