SELECT name, craft, count(*) AS listings, message
FROM (${replication.payload_messages})
WHERE NOT used_fallback
GROUP BY ALL
