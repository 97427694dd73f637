WITH rules(host, path) AS (
  VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
parsed AS (
  SELECT page_id,
    translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parsed p LEFT JOIN rules r ON suffix('.' || p.host, '.' || r.host) AND prefix(p.path, r.path)
GROUP BY ALL
