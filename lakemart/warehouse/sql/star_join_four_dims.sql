SELECT sales.* EXCLUDE (year, month), salesperson_name, region, year, month
FROM (${warehouse.star_join_three_dims}) AS sales
JOIN dimsalesperson USING (salesperson_id)
