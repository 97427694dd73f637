WITH kept AS (
  SELECT name, link, position, speed, epoch(time) - epoch(TIMESTAMPTZ '2024-06-21 16:20:00Z') AS second
  FROM (SELECT 0 AS source, -seq AS place, name, time, link, position, speed FROM observations
        UNION ALL
        SELECT 1, seq, name, time, link, position, speed FROM reported)
  WHERE link <> 'null'
  QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY source, place) = 1),
scores AS (
  SELECT 'least_busy' AS question, link AS winner, count(*)::DOUBLE AS value, count(*) AS n
  FROM kept WHERE second BETWEEN 200 AND 500 GROUP BY link
  UNION ALL
  SELECT 'fastest', link, avg(speed), count(*) FROM kept WHERE second BETWEEN 120 AND 245 GROUP BY link
  UNION ALL
  SELECT 'longest_route', name, if(count(*) = 1, 0, (count(DISTINCT link) - 1) * 500
         + last(position ORDER BY second) - first(position ORDER BY second)), count(*)
  FROM kept WHERE second BETWEEN 120 AND 245 GROUP BY name)
SELECT question, winner, value, (sum(n) OVER rivals)::BIGINT AS n_rows
FROM scores
WINDOW rivals AS (PARTITION BY question)
QUALIFY round(value, 6) = round(if(question = 'least_busy', min(value) OVER rivals, max(value) OVER rivals), 6)
