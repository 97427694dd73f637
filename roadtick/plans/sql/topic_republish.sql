WITH runs(run_no, run_start) AS (VALUES (1, TIMESTAMP '2024-06-21 16:20:00'), (2, TIMESTAMP '2024-06-21 23:45:00')),
sent AS (
  SELECT t, seq, name, orig, dest, link, x, s, v FROM published
  UNION ALL
  SELECT 0, -1, 'null', 'null', 'null', 'null', NULL, NULL, NULL)
SELECT row_number() OVER (ORDER BY run_no, t, seq) AS message_no, run_no::BIGINT AS run_no,
       name, orig AS origin, dest AS destination, strftime(run_start + to_seconds(t), '%d/%m/%Y %H:%M:%S') AS time, link,
       CASE WHEN isfinite(x) THEN x END AS position,
       CASE WHEN isfinite(s) THEN s END AS spacing,
       CASE WHEN isfinite(v) THEN v END AS speed
FROM runs, sent
