WITH entries AS (
    SELECT 'least_busy' AS question, link AS winner, sum(vcount)::DOUBLE AS value, -value AS merit
    FROM stored_link_stats WHERE time BETWEEN 200 AND 500 AND link <> 'null' GROUP BY link
    UNION ALL
    SELECT 'fastest', link, avg(speed), avg(speed) FROM period_observations GROUP BY link
    UNION ALL
    SELECT 'longest_route', name, route_distance, route_distance FROM period_distances
), best AS (
    SELECT * FROM entries QUALIFY merit = max(merit) OVER (PARTITION BY question)
)
SELECT question, CASE count(winner) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'tie' END AS outcome,
       count(winner) AS n_winners, max(value) AS value,
       coalesce(list(winner ORDER BY winner) FILTER (winner IS NOT NULL), []) AS winners
FROM (VALUES ('least_busy'), ('fastest'), ('longest_route')) AS questions(question) LEFT JOIN best USING (question)
GROUP BY question
