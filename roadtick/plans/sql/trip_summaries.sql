SELECT name, origin, destination,
       CASE WHEN arrive_t IS NOT NULL THEN 'arrived' WHEN depart_t IS NOT NULL THEN 'driving'
            ELSE 'waiting' END AS status,
       depart_t, arrive_t, wait_seconds, travel_seconds, n_links
FROM trips
