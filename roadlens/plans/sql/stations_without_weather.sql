SELECT n.station_id, n.city_name,
       CASE WHEN w.city_name IS NULL THEN 'missing_from_batch' ELSE 'weather_unparsed' END AS reason
FROM nearest n LEFT JOIN snapshot w ON w.city_name = n.city_name
WHERE w.city_name IS NULL
   OR (w.temperature_c IS NULL AND w.snowfall_cm IS NULL AND w.wind_speed_kmh IS NULL AND w.weather_code IS NULL)
