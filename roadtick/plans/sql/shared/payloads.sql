-- Each message with its JSON object, which is null if the payload is anything else or has a bare infinity.
SELECT seq, broker_time, value,
       CASE WHEN json_valid(replace(lower(text), 'inf', 'x')) AND json_valid(text)
            THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS body
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
