SELECT *, name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM (${replication.json_flatten})
