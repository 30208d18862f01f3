SELECT sales_id, date, year(date)::INT AS year, month(date)::INT AS month FROM salesfact
