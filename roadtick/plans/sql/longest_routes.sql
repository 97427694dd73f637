SELECT name, route_distance FROM period_distances QUALIFY route_distance = max(route_distance) OVER ()
