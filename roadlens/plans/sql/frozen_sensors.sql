-- readings from _deduplicated.sql
, measured AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, sensor_name ORDER BY measured_time)
            - row_number() OVER (PARTITION BY station_id, sensor_name, sensor_value ORDER BY measured_time) AS run
    FROM readings
    WHERE station_id IS NOT NULL AND sensor_name IS NOT NULL AND measured_time IS NOT NULL AND sensor_value IS NOT NULL
),
runs AS (
    SELECT station_id, sensor_name, sensor_value, count(*) AS run_length, min(measured_time) AS frozen_from, max(measured_time) AS frozen_to
    FROM measured GROUP BY station_id, sensor_name, sensor_value, run
),
ranked AS (
    SELECT *, sum(run_length) OVER (PARTITION BY station_id, sensor_name) AS measurements,
           row_number() OVER (PARTITION BY station_id, sensor_name ORDER BY run_length DESC, frozen_from) AS place
    FROM runs
)
SELECT station_id, sensor_name, CAST(measurements AS BIGINT) AS measurements, run_length, sensor_value AS frozen_value, frozen_from, frozen_to
FROM ranked WHERE place = 1
