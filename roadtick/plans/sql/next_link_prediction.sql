WITH training AS (
    SELECT * FROM turns WHERE time < TIMESTAMPTZ '2024-06-21 16:40:00+00'
), by_destination AS (
    SELECT link, destination, next_link, count(*) / sum(count(*)) OVER (PARTITION BY link, destination) AS probability
    FROM training GROUP BY link, destination, next_link
    QUALIFY row_number() OVER (PARTITION BY link, destination ORDER BY count(*) DESC, next_link) = 1
), by_link AS (
    SELECT link, next_link, count(*) / sum(count(*)) OVER (PARTITION BY link) AS probability
    FROM training GROUP BY link, next_link
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY count(*) DESC, next_link) = 1
)
SELECT name, time, link, turns.next_link AS actual_link,
       coalesce(by_destination.next_link, by_link.next_link) AS predicted_link,
       coalesce(by_destination.probability, by_link.probability) AS probability
FROM turns LEFT JOIN by_destination USING (link, destination) LEFT JOIN by_link USING (link)
WHERE time >= TIMESTAMPTZ '2024-06-21 16:40:00+00'
