, ordered AS (
    SELECT station_id, measured_time, avg_speed_kmh AS speed,
           lag(measured_time) OVER (PARTITION BY station_id ORDER BY measured_time) AS prev_time,
           lag(avg_speed_kmh) OVER (PARTITION BY station_id ORDER BY measured_time) AS prev_speed
    FROM report WHERE measured_time IS NOT NULL
)
SELECT station_id, measured_time, prev_time, prev_speed, speed, CAST(prev_speed AS DOUBLE) - CAST(speed AS DOUBLE) AS drop_kmh
FROM ordered
WHERE prev_time IS NOT NULL AND measured_time - prev_time <= INTERVAL 2 HOUR AND prev_speed - speed >= 30
