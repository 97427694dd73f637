SELECT seq, name, wire_time AS time FROM published
