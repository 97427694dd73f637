WITH spans AS (
    SELECT orig, dest, demand, times.t_start AS t_start, times.t_end AS t_end,
           unnest(range(floor(times.t_start / 300)::BIGINT * 300, times.t_end, 300)) AS period_start
    FROM demands
    WHERE isfinite(demand) AND demand > 0 AND times.t_end > times.t_start
), plans AS (
    SELECT orig, dest, period_start,
           sum(demand * (least(t_end, period_start + 300) - greatest(t_start, period_start))) AS n_planned
    FROM spans GROUP BY ALL
), departures AS (
    SELECT orig, dest, floor(t / 300)::BIGINT * 300 AS period_start, sum(coalesce(dn, 5))::BIGINT AS n_departed
    FROM (SELECT * FROM trip_rows WHERE on_road QUALIFY row_number() OVER (PARTITION BY name ORDER BY t, seq) = 1)
    GROUP BY ALL
)
SELECT orig, dest, period_start, coalesce(n_planned, 0) AS planned, coalesce(n_departed, 0) AS departed,
       sum(planned) OVER so_far AS planned_so_far, (sum(departed) OVER so_far)::BIGINT AS departed_so_far
FROM plans FULL JOIN departures USING (orig, dest, period_start)
WHERE orig IS NOT NULL AND dest IS NOT NULL
WINDOW so_far AS (PARTITION BY orig, dest ORDER BY period_start)
