SELECT station_id, CAST(hour(measured_time) AS INTEGER) AS hour_of_day, count(*) AS rows,
       avg(CAST(avg_speed_kmh AS DOUBLE)) AS mean_speed, min(avg_speed_kmh) AS min_speed, max(avg_speed_kmh) AS max_speed
FROM report WHERE measured_time IS NOT NULL
GROUP BY station_id, hour(measured_time)
