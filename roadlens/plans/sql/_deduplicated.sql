readings AS (
    SELECT ingest_timestamp, station_id, sensor_id, sensor_name, sensor_value, unit, measured_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id, sensor_name, measured_time
            ORDER BY ingest_timestamp, sensor_value NULLS LAST, sensor_id NULLS LAST, unit NULLS FIRST
        ) AS rn
        FROM sensor_readings
        WHERE station_id IS NOT NULL AND sensor_name IS NOT NULL AND measured_time IS NOT NULL
    )
    WHERE rn = 1
    UNION ALL
    SELECT * FROM sensor_readings
    WHERE station_id IS NULL OR sensor_name IS NULL OR measured_time IS NULL
),
