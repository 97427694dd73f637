WITH counted AS (
    SELECT seq, name, t, link, CASE WHEN isfinite(x) THEN x END AS x, CASE WHEN isfinite(v) THEN v END AS v
    FROM published WHERE name <> 'null' AND link <> 'null'
), entries AS (
    SELECT 'least_busy' AS question, link AS winner, count(*)::DOUBLE AS value, -1 AS direction
    FROM counted WHERE t BETWEEN 200 AND 500 GROUP BY link
    UNION ALL
    SELECT 'fastest', link, avg(v), 1 FROM counted WHERE t BETWEEN 120 AND 245 GROUP BY link
    UNION ALL
    SELECT 'longest_route', name,
           if(count(*) = 1, 0, (count(DISTINCT link) - 1) * 500 + last(x ORDER BY t, seq) - first(x ORDER BY t, seq)), 1
    FROM counted WHERE t BETWEEN 120 AND 245 GROUP BY name
), best AS (
    SELECT * FROM entries
    QUALIFY direction * round(value, 6) = max(direction * round(value, 6)) OVER (PARTITION BY question)
)
SELECT question, CASE count(winner) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'tie' END AS outcome,
       count(winner) AS n_winners, max(value) AS value,
       coalesce(list(winner ORDER BY winner) FILTER (winner IS NOT NULL), []) AS winners
FROM (VALUES ('least_busy'), ('fastest'), ('longest_route')) AS questions(question) LEFT JOIN best USING (question)
GROUP BY question
