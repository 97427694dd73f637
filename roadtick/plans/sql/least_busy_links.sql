SELECT link, sum(vcount)::BIGINT AS sum_count
FROM stored_link_stats
WHERE time BETWEEN 200 AND 500 AND link <> 'null'
GROUP BY link
QUALIFY sum_count = min(sum_count) OVER ()
