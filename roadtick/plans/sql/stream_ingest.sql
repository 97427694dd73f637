SELECT seq, name, origin, destination, time, link, position, spacing, speed FROM run_positions
