readings AS (
    SELECT * FROM sensor_readings
),
