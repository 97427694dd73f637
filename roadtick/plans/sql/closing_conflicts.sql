WITH pairs AS (
    SELECT name, time, link, lead(name) OVER ahead AS leader, lead(position) OVER ahead - position AS gap,
           speed - lead(speed) OVER ahead AS closing_speed
    FROM tracks
    WHERE position >= 0 AND speed >= 0
    WINDOW ahead AS (PARTITION BY link, time ORDER BY position, seq)
)
SELECT *, gap / closing_speed AS seconds_to_reach FROM pairs WHERE closing_speed > 0 AND gap < 5 * closing_speed
