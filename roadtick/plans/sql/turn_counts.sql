SELECT turns.link AS from_link, next_link AS to_link, CASE WHEN a.to_node = b.from_node THEN a.to_node END AS node,
       count(*) AS n_turns, count(*) / sum(count(*)) OVER (PARTITION BY turns.link) AS share
FROM turns LEFT JOIN road_links AS a ON a.link = turns.link LEFT JOIN road_links AS b ON b.link = next_link
GROUP BY turns.link, next_link, a.to_node, b.from_node
