WITH updates AS (
    SELECT * EXCLUDE (seq, broker_time) FROM reported QUALIFY seq = max(seq) OVER (PARTITION BY name, time)
)
SELECT * EXCLUDE (seq), 'kept' AS action FROM tracks ANTI JOIN updates USING (name, time)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN tracks USING (name, time)
UNION ALL
SELECT *, 'updated' FROM updates SEMI JOIN tracks USING (name, time)
