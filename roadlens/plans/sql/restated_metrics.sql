, selected AS (
    SELECT *, contains(sensor_name, 'KESKINOPEUS') AS is_speed, contains(sensor_name, 'OHITUKSET') AS is_volume,
           min(ingest_timestamp) OVER (PARTITION BY measured_time, station_id) AS first_landed
    FROM sensor_readings
    WHERE contains(sensor_name, '60MIN') AND (contains(sensor_name, 'KESKINOPEUS') OR contains(sensor_name, 'OHITUKSET'))
      AND station_id IS NOT NULL AND measured_time IS NOT NULL
),
figures AS (
    SELECT measured_time, station_id, min(first_landed) AS first_landed, max(ingest_timestamp) AS last_landed,
           count(DISTINCT ingest_timestamp) AS batches,
           avg(sensor_value) FILTER (is_speed AND ingest_timestamp = first_landed) AS s0,
           avg(sensor_value) FILTER (is_speed) AS s1,
           sum(sensor_value) FILTER (is_volume AND ingest_timestamp = first_landed) AS v0,
           sum(sensor_value) FILTER (is_volume) AS v1
    FROM selected
    GROUP BY measured_time, station_id
),
typed AS (
    SELECT measured_time, station_id, first_landed, last_landed, batches,
           CAST(CAST(s0 AS VARCHAR) AS DECIMAL(10, 1)) AS first_speed, CAST(CAST(s1 AS VARCHAR) AS DECIMAL(10, 1)) AS final_speed,
           CAST(trunc(v0) AS BIGINT) AS first_volume, CAST(trunc(v1) AS BIGINT) AS final_volume
    FROM figures
)
SELECT * FROM typed
WHERE first_speed IS DISTINCT FROM final_speed OR first_volume IS DISTINCT FROM final_volume
