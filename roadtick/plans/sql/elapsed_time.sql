SELECT seq, name, link, elapsed AS time FROM run_positions
