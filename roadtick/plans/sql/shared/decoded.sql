-- Each message with its eight typed fields.
SELECT seq, broker_time, value, body IS NOT NULL AS is_object,
       body ->> 'name' AS name, body ->> 'origin' AS origin, body ->> 'destination' AS destination,
       CASE WHEN regexp_full_match(body ->> 'time', '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(body ->> 'time', '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC' END AS time,
       body ->> 'link' AS link,
       list_filter([try_cast((body -> 'position')::VARCHAR AS DOUBLE)], lambda m: isfinite(m))[1] AS position,
       list_filter([try_cast((body -> 'spacing')::VARCHAR AS DOUBLE)], lambda m: isfinite(m))[1] AS spacing,
       list_filter([try_cast((body -> 'speed')::VARCHAR AS DOUBLE)], lambda m: isfinite(m))[1] AS speed
FROM payloads
