WITH sizes (table_name, rows_written, mark, filled, text_chars) AS (
    SELECT 'salesfact', count(*), max(sales_id),
        (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM salesfact)),
        sum(length(note))
    FROM salesfact
    UNION ALL
    SELECT 'dimcustomer', count(*), max(customer_id),
        (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM dimcustomer)),
        sum(length(concat(customer_name, country)))
    FROM dimcustomer
    UNION ALL
    SELECT 'dimproduct', count(*), max(product_id),
        (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM dimproduct)),
        sum(length(concat(product_name, category)))
    FROM dimproduct
    UNION ALL
    SELECT 'dimsalesperson', count(*), max(salesperson_id),
        (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM dimsalesperson)),
        sum(length(concat(salesperson_name, region)))
    FROM dimsalesperson
    UNION ALL
    SELECT 'api_payloads', count(*), max(payload_id),
        (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM api_payloads)),
        sum(length(body))
    FROM api_payloads
)
SELECT table_name, if(rows_written > 0, 'written', 'empty') AS status, rows_written, mark,
    (rows_written * len(filled) - list_sum(filled))::BIGINT AS null_cells,
    coalesce(text_chars, 0)::BIGINT AS text_chars
FROM sizes
