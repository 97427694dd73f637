WITH records AS (
    SELECT line_id, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')
    ) AS f
    FROM export_lines
    WHERE line NOT IN ('', 'name,dn,orig,dest,t,link,x,s,v')
), judged AS (
    SELECT line_id,
           CASE WHEN len(f) <> 9 THEN 'field_count'
                WHEN len(list_filter([f[2], f[5]], lambda n: n IS NOT NULL
                         AND (NOT regexp_full_match(n, '[+-]?\d+') OR try_cast(n AS BIGINT) IS NULL))) > 0
                  OR len(list_filter(f[7:9], lambda n:
                         NOT regexp_full_match(n, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) > 0 THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS fields,
           list_transform(fields[7:9], lambda n: if(isfinite(try_cast(n AS DOUBLE)), n::DOUBLE, NULL)) AS measures
    FROM records
)
SELECT line_id, status, fields[1] AS name, fields[3] AS origin, fields[4] AS destination, fields[5]::BIGINT AS time,
       fields[6] AS link, measures[1] AS position, measures[2] AS spacing, measures[3] AS speed
FROM judged
