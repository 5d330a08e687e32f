-- readings from _deduplicated.sql
, hours AS (
    SELECT station_id, date_trunc('hour', measured_time) AS hour, any_value(region_name) AS region_name,
           avg(CAST(avg_speed_kmh AS DOUBLE)) AS speed, avg(total_volume_cars) AS volume, max(snowfall) AS snowfall
    FROM enriched_asof
    WHERE measured_time IS NOT NULL AND avg_speed_kmh > 0 AND avg_speed_kmh < 150 AND total_volume_cars >= 0
    GROUP BY station_id, date_trunc('hour', measured_time)
),
free AS (
    SELECT a.station_id, min(a.speed) AS free_speed
    FROM hours a
    WHERE 100 * (SELECT count(*) FROM hours b WHERE b.station_id = a.station_id AND b.speed <= a.speed)
          >= 85 * (SELECT count(*) FROM hours b WHERE b.station_id = a.station_id)
    GROUP BY a.station_id
)
SELECT region_name,
       CASE WHEN speed >= 60 THEN 'NORMAL' WHEN snowfall > 0 THEN 'WEATHER_IMPACT' WHEN volume > 800 THEN 'HIGH_VOLUME'
            ELSE 'UNKNOWN_CONGESTION' END AS probable_cause,
       count(*) AS station_hours, sum(volume) AS vehicles,
       sum(greatest(0, volume * (1 / greatest(speed, 5) - 1 / greatest(free_speed, 5)))) AS hours_lost_per_km
FROM hours JOIN free USING (station_id)
GROUP BY ALL
