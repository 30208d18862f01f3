SELECT file_path, row_key AS ticket_id,
    try_cast(cell['opened_at'] AS TIMESTAMP) AS opened_at,
    try_cast(cell['priority'] AS INT) AS priority,
    cell['subject'] AS subject,
    cell['body'] AS body
FROM (${replication.records})
WHERE is_good AND file_path LIKE 'tickets/%'
