SELECT city_name, 'fetched_not_located' AS side, count(*) AS rows
FROM weather_fetches WHERE city_name NOT IN (SELECT city_name FROM locations)
GROUP BY city_name
UNION ALL
SELECT city_name, 'located_never_fetched', 0
FROM locations WHERE city_name NOT IN (SELECT city_name FROM weather_fetches)
