-- The observations of the standing range.
SELECT * FROM observations
WHERE time BETWEEN TIMESTAMPTZ '2024-06-21 16:22:00+00' AND TIMESTAMPTZ '2024-06-21 16:24:05+00'
