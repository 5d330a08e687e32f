, per_hour AS (
    SELECT station_id, date_trunc('hour', measured_time) AS h,
           bool_or(avg_speed_kmh IS NOT NULL AND total_volume_cars IS NOT NULL) AS both_metrics,
           bool_or(avg_speed_kmh IS NOT NULL) AS has_speed,
           bool_or(total_volume_cars IS NOT NULL) AS has_volume
    FROM metrics
    WHERE station_id IS NOT NULL AND measured_time IS NOT NULL
    GROUP BY station_id, date_trunc('hour', measured_time)
)
SELECT station_id, CAST(h AS DATE) AS day, count(*) AS hours,
       count(*) FILTER (WHERE both_metrics) AS complete_hours,
       count(*) FILTER (WHERE has_speed AND NOT has_volume) AS speed_only_hours,
       count(*) FILTER (WHERE has_volume AND NOT has_speed) AS volume_only_hours,
       CAST(count(*) FILTER (WHERE both_metrics) AS DOUBLE) / count(*) AS complete_share
FROM per_hour
GROUP BY station_id, CAST(h AS DATE)
