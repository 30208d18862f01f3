-- Each record of the lake with its non-empty values by column name, its verdict and its key.
WITH files AS (${replication.files}),
declared (table_name, names, types) AS (
    VALUES
        ('payments', ['payment_id', 'paid_on', 'amount', 'instalments'],
            ['bigint', 'date', 'decimal', 'int']),
        ('shipments', ['shipment_id', 'shipped_at', 'parcels', 'weight_kg', 'express'],
            ['bigint', 'timestamp', 'int', 'double', 'boolean']),
        ('tickets', ['ticket_id', 'opened_at', 'priority'], ['bigint', 'timestamp', 'int']),
        ('coupons', ['coupon_id'], ['bigint']),
        ('depots.v2', ['depot_id'], ['bigint'])
),
records AS (
    SELECT file_path, modified_at, table_name, header, unnest(records[2:]) AS fields,
        coalesce(names, header[1:1]) AS names, coalesce(types, ['bigint']) AS types
    FROM files LEFT JOIN declared USING (table_name)
),
valued AS (
    SELECT *, map(header, [nullif(fields[i], '') FOR i IN generate_series(1, len(header))]) AS cell
    FROM records
),
judged AS (
    SELECT *, len(fields) = len(header) AND list_bool_and([
        c.text IS NULL OR CASE c.type
            WHEN 'bigint' THEN regexp_full_match(c.text, '-?\d+(\.0)?')
                AND try_cast(c.text AS BIGINT) NOTNULL
            WHEN 'int' THEN regexp_full_match(c.text, '-?\d+(\.0)?')
                AND try_cast(c.text AS INT) NOTNULL
            WHEN 'decimal' THEN regexp_full_match(c.text, '-?\d+(\.\d\d?)?')
                AND try_cast(c.text AS DECIMAL(18, 2)) NOTNULL
            WHEN 'double' THEN regexp_full_match(c.text, '-?\d+(\.\d+)?')
            WHEN 'date' THEN regexp_full_match(c.text, '\d{4}-\d\d-\d\d')
                AND try_cast(c.text AS DATE) NOTNULL
            WHEN 'timestamp' THEN
                regexp_full_match(c.text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?')
                AND try_cast(c.text AS TIMESTAMP) NOTNULL
            WHEN 'boolean' THEN c.text IN ('True', 'False')
        END
        FOR c IN [{text: cell[names[i]], type: types[i]} FOR i IN generate_series(1, len(names))]
    ]) AS is_good
    FROM valued
)
SELECT file_path, modified_at, table_name, cell, is_good,
    if(is_good, try_cast(cell[names[1]] AS BIGINT), NULL) AS row_key
FROM judged
