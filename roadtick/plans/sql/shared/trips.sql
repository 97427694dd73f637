-- One row per trip of the export.
SELECT name,
       first(orig ORDER BY t, seq) FILTER (orig IS NOT NULL) AS origin,
       first(dest ORDER BY t, seq) FILTER (dest IS NOT NULL) AS destination,
       min(t) FILTER (on_road) AS depart_t,
       min(t) FILTER (link = 'trip_end') AS arrive_t,
       depart_t - min(t) AS wait_seconds,
       arrive_t - depart_t AS travel_seconds,
       count(DISTINCT link) FILTER (on_road) AS n_links
FROM trip_rows
GROUP BY name
