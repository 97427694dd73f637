SELECT batch_id, link, time, vcount, vspeed FROM stored_link_stats WHERE time BETWEEN 200 AND 500
