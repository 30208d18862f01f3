WITH parsed AS (
    SELECT payload_id, if(http_status < 400 AND json_valid(body), body, '{}') AS reply
    FROM api_payloads
),
judged AS (
    SELECT payload_id,
        NOT coalesce(json_type(reply, '$.number') IN ('BIGINT', 'UBIGINT')
            AND json_type(reply, '$.people') = 'ARRAY', false) AS used_fallback,
        if(used_fallback,
            '{"number": 12, "people": [{"name": "unknown", "craft": "unknown"}]}',
            reply) AS usable
    FROM parsed
),
listed AS (SELECT *, json_extract(usable, '$.people[*]') AS people FROM judged)
SELECT payload_id,
    generate_subscripts(people, 1)::INT AS record_no,
    (usable ->> '$.number')::BIGINT AS number,
    unnest(people) ->> '$.name' AS name,
    unnest(people) ->> '$.craft' AS craft,
    used_fallback
FROM listed
