SELECT 'repeated_name' AS problem, city_name, count(*) AS rows,
       count(DISTINCT CASE WHEN w_lat IS NOT NULL AND w_lon IS NOT NULL THEN (w_lat, w_lon) END) AS positions
FROM weather_points WHERE city_name IS NOT NULL GROUP BY city_name HAVING count(*) >= 2
UNION ALL
SELECT 'shared_point', min(city_name), count(DISTINCT city_name), 1
FROM weather_points WHERE w_lat IS NOT NULL AND w_lon IS NOT NULL AND city_name IS NOT NULL
GROUP BY w_lat, w_lon HAVING count(DISTINCT city_name) >= 2
UNION ALL
SELECT 'missing_coordinate', city_name, 1, 0 FROM weather_points WHERE w_lat IS NULL OR w_lon IS NULL
