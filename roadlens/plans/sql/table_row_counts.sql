SELECT 'weather_points' AS table_name, count(*) AS row_count FROM weather_points
UNION ALL SELECT 'station_fetches', count(*) FROM station_fetches
UNION ALL SELECT 'traffic_fetches', count(*) FROM traffic_fetches
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'weather_fetches', count(*) FROM weather_fetches
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
