WITH distances AS (
    SELECT name, count(DISTINCT link) AS n_links, count(*) AS n_positions,
           if(n_positions = 1, 0,
              (n_links - 1) * 500 + last(position ORDER BY time, seq) - first(position ORDER BY time, seq)
           ) AS route_distance
    FROM reported
    GROUP BY name
)
SELECT *, coalesce(round(route_distance, 6) = max(round(route_distance, 6)) OVER (), false) AS is_longest
FROM distances
