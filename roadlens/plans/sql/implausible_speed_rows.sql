SELECT measured_time, station_id, region_name, avg_speed_kmh, total_volume_cars,
       CASE WHEN avg_speed_kmh IS NULL THEN 'no_speed'
            WHEN avg_speed_kmh <= 0 THEN 'not_positive'
            ELSE 'too_fast' END AS reason
FROM enriched
WHERE avg_speed_kmh IS NULL OR avg_speed_kmh <= 0 OR avg_speed_kmh >= 150
