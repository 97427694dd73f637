WITH passages AS (
    SELECT link AS first_link, lead(link) OVER along AS second_link, lead(link, 2) OVER along AS third_link
    FROM visits
    WINDOW along AS (PARTITION BY name, track ORDER BY time)
)
SELECT *, count(*) AS approx_passages
FROM passages
WHERE third_link IS NOT NULL
GROUP BY ALL
ORDER BY approx_passages DESC, first_link, second_link, third_link
LIMIT 50
