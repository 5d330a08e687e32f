SELECT station_id, measured_time, region_name, avg_speed_kmh, traffic_status, probable_cause
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_time DESC) AS rn
    FROM report WHERE measured_time IS NOT NULL
)
WHERE rn = 1
