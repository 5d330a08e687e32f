-- readings from _payloads.sql
SELECT measured_time, match_hour, station_id, region_name, latitude, longitude, avg_speed_kmh, total_volume_cars,
       temperature, snowfall, wind_speed, traffic_status, road_condition, wind_warning, probable_cause
FROM report
