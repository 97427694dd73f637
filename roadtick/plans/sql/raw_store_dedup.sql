WITH copies AS (
    SELECT min(seq) AS seq, count(*) AS n_copies, count(DISTINCT (link, position, spacing, speed)) > 1 AS conflicting
    FROM observations
    GROUP BY name, time
)
SELECT * FROM observations JOIN copies USING (seq)
