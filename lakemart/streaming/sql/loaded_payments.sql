-- The payments target, apart from the time of each load.
SELECT file_path, row_key AS payment_id,
    try_cast(cell['paid_on'] AS DATE) AS paid_on,
    try_cast(cell['amount'] AS DECIMAL(18, 2)) AS amount,
    try_cast(cell['instalments'] AS INT) AS instalments,
    cell['voucher'] AS voucher
FROM (${replication.records})
WHERE is_good AND file_path LIKE 'payments/%'
