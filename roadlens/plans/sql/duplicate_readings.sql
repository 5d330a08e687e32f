SELECT station_id, sensor_name, measured_time, count(*) AS copies,
       count(DISTINCT sensor_value) AS distinct_values, count(DISTINCT ingest_timestamp) AS batches
FROM sensor_readings
WHERE station_id IS NOT NULL AND sensor_name IS NOT NULL AND measured_time IS NOT NULL
GROUP BY station_id, sensor_name, measured_time
HAVING count(*) >= 2
