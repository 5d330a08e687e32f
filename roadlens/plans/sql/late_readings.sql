SELECT *, CAST(trunc((epoch_us(ingest_timestamp) - epoch_us(measured_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM sensor_readings
WHERE measured_time IS NOT NULL AND ingest_timestamp - measured_time > INTERVAL 2 HOUR
