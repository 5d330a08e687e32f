SELECT l.city_name, count(n.station_id) AS stations, avg(n.dist_score) AS mean_dist, max(n.dist_score) AS max_dist
FROM locations l LEFT JOIN nearest n ON n.city_name = l.city_name
GROUP BY l.city_name
