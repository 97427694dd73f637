SELECT field, count(*) AS n_messages, count(*) FILTER (last_type = 'NULL') AS n_null
FROM (
    SELECT seq, entry.key AS field, arg_max(entry.type, entry.id) AS last_type
    FROM payloads, json_each(body) AS entry
    GROUP BY ALL
)
GROUP BY field
