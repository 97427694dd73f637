SELECT link, max(time) FILTER (time < 200) AS last_before, min(time) FILTER (time > 500) AS first_after
FROM road_links LEFT JOIN (SELECT link, time FROM stored_link_stats WHERE vcount > 0) USING (link)
GROUP BY link
HAVING count(*) FILTER (time BETWEEN 200 AND 500) = 0
