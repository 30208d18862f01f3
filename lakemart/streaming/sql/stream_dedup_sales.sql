SELECT DISTINCT * FROM (${warehouse.stage_sales})
