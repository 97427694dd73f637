SELECT name, n_links, n_positions, route_distance FROM period_distances
