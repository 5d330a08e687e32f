SELECT r.region_name, r.probable_cause AS reported_cause,
       CASE WHEN t.snowfall > 0 THEN 'WEATHER_IMPACT' WHEN r.total_volume_cars > 800 THEN 'HIGH_VOLUME' ELSE 'UNKNOWN_CONGESTION' END AS cause_then,
       count(*) AS rows, count(*) FILTER (t.weather_time IS NULL) AS without_weather
FROM report r
JOIN enriched_asof t ON t.station_id = r.station_id AND t.measured_time IS NOT DISTINCT FROM r.measured_time
WHERE r.traffic_status = 'CONGESTED'
GROUP BY ALL
