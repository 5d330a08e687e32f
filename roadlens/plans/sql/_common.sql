locations AS (
    SELECT city_name, w_lat, w_lon
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY w_lat, w_lon) AS rn
        FROM weather_points
        WHERE city_name IS NOT NULL AND w_lat IS NOT NULL AND w_lon IS NOT NULL
    )
    WHERE rn = 1
),
station_features AS (
    SELECT ingest_id, ingest_timestamp, unnest(json_extract(j, '$.features[*]')) AS f
    FROM (
        SELECT ingest_id, ingest_timestamp, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j
        FROM station_fetches
    )
    WHERE json_type(j, '$.features') = 'ARRAY'
),
station_points AS (
    SELECT
        ingest_id,
        ingest_timestamp,
        CASE
            WHEN TRY_CAST(json_extract_string(f, '$.id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(f, '$.id') AS DOUBLE))
            THEN CAST(TRY_CAST(json_extract_string(f, '$.id') AS DOUBLE) AS BIGINT)
        END AS station_id,
        TRY_CAST(json_extract_string(f, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract_string(f, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude
    FROM station_features
),
stations AS (
    SELECT station_id, longitude, latitude, ingest_timestamp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id ORDER BY ingest_timestamp DESC, latitude, longitude
        ) AS rn
        FROM station_points
        WHERE station_id IS NOT NULL AND latitude BETWEEN 59 AND 72 AND longitude BETWEEN 19 AND 33
    )
    WHERE rn = 1
),
nearest AS (
    SELECT station_id, city_name, dist_score
    FROM (
        SELECT
            s.station_id,
            l.city_name,
            sqrt((s.latitude - l.w_lat) * (s.latitude - l.w_lat) + (s.longitude - l.w_lon) * (s.longitude - l.w_lon)) AS dist_score,
            row_number() OVER (
                PARTITION BY s.station_id
                ORDER BY sqrt((s.latitude - l.w_lat) * (s.latitude - l.w_lat) + (s.longitude - l.w_lon) * (s.longitude - l.w_lon)), l.city_name
            ) AS rn
        FROM stations s CROSS JOIN locations l
    )
    WHERE rn = 1
),
weather_json AS (
    SELECT ingest_id, city_name, ingest_timestamp, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j
    FROM weather_fetches
),
weather_parsed AS (
    SELECT
        ingest_id,
        ingest_timestamp,
        city_name,
        CASE WHEN json_type(j, '$.current.time') = 'VARCHAR'
             THEN TRY_CAST(json_extract_string(j, '$.current.time') || 'Z' AS TIMESTAMPTZ) END AS forecast_time,
        CASE WHEN json_type(j, '$.current.temperature_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.current.temperature_2m') AS DOUBLE) END AS temperature_c,
        CASE WHEN json_type(j, '$.current.wind_speed_10m') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.current.wind_speed_10m') AS DOUBLE) END AS wind_speed_kmh,
        CASE WHEN json_type(j, '$.current.snowfall') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.current.snowfall') AS DOUBLE) END AS snowfall_cm,
        CASE WHEN json_type(j, '$.current.rain') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.current.rain') AS DOUBLE) END AS rain_mm,
        CASE WHEN json_type(j, '$.current.weather_code') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(j, '$.current.weather_code') AS BIGINT) END AS weather_code
    FROM weather_json
),
snapshot AS (
    SELECT city_name, temperature_c, snowfall_cm, wind_speed_kmh, weather_code, ingest_timestamp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY ingest_id) AS rn
        FROM weather_parsed
        WHERE ingest_timestamp = (SELECT max(ingest_timestamp) FROM weather_fetches)
    )
    WHERE rn = 1
),
metrics AS (
    SELECT
        measured_time,
        station_id,
        CAST(CAST(avg(CASE WHEN contains(sensor_name, 'KESKINOPEUS') THEN sensor_value END) AS VARCHAR) AS DECIMAL(10, 1)) AS avg_speed_kmh,
        CAST(trunc(sum(CASE WHEN contains(sensor_name, 'OHITUKSET') THEN sensor_value END)) AS BIGINT) AS total_volume_cars
    FROM readings
    WHERE contains(sensor_name, '60MIN') AND (contains(sensor_name, 'KESKINOPEUS') OR contains(sensor_name, 'OHITUKSET'))
    GROUP BY measured_time, station_id
),
enriched AS (
    SELECT
        m.measured_time,
        m.station_id,
        n.city_name AS region_name,
        s.latitude,
        s.longitude,
        m.avg_speed_kmh,
        m.total_volume_cars,
        n.city_name AS weather_source,
        w.temperature_c AS temperature,
        coalesce(w.snowfall_cm, 0) AS snowfall,
        coalesce(w.wind_speed_kmh, 0) AS wind_speed,
        coalesce(w.weather_code, 0) AS weather_code
    FROM metrics m
    JOIN stations s ON s.station_id = m.station_id
    JOIN nearest n ON n.station_id = m.station_id
    LEFT JOIN snapshot w ON w.city_name = n.city_name
),
report AS (
    SELECT
        measured_time,
        date_trunc('hour', measured_time) AS match_hour,
        station_id,
        region_name,
        latitude,
        longitude,
        avg_speed_kmh,
        total_volume_cars,
        temperature,
        snowfall,
        wind_speed,
        CASE WHEN avg_speed_kmh < 60 THEN 'CONGESTED'
             WHEN avg_speed_kmh BETWEEN 60 AND 85 THEN 'SLOW'
             ELSE 'FREE_FLOW' END AS traffic_status,
        CASE WHEN snowfall > 0 THEN 'SNOWY'
             WHEN temperature < 0 AND snowfall = 0 THEN 'ICY_COLD'
             WHEN temperature >= 0 AND snowfall = 0 THEN 'DRY_NORMAL'
             ELSE 'UNKNOWN' END AS road_condition,
        CASE WHEN wind_speed > 15 THEN 'HIGH_WIND' ELSE 'NORMAL_WIND' END AS wind_warning,
        CASE WHEN avg_speed_kmh < 60 AND snowfall > 0 THEN 'WEATHER_IMPACT'
             WHEN avg_speed_kmh < 60 AND total_volume_cars > 800 THEN 'HIGH_VOLUME'
             WHEN avg_speed_kmh < 60 THEN 'UNKNOWN_CONGESTION'
             ELSE 'NORMAL' END AS probable_cause
    FROM enriched
    WHERE avg_speed_kmh > 0 AND avg_speed_kmh < 150
),
per_time AS (
    SELECT city_name, ingest_timestamp, temperature_c, snowfall_cm, wind_speed_kmh, weather_code
    FROM (SELECT *, row_number() OVER (PARTITION BY city_name, ingest_timestamp ORDER BY ingest_id) AS rn FROM weather_parsed)
    WHERE rn = 1
),
base AS (
    SELECT m.measured_time, m.station_id, n.city_name AS region_name, s.latitude, s.longitude, m.avg_speed_kmh, m.total_volume_cars
    FROM metrics m
    JOIN stations s ON s.station_id = m.station_id
    JOIN nearest n ON n.station_id = m.station_id
),
enriched_asof AS (
    SELECT b.measured_time, b.station_id, b.region_name, b.latitude, b.longitude, b.avg_speed_kmh, b.total_volume_cars,
           w.temperature_c AS temperature, coalesce(w.snowfall_cm, 0) AS snowfall, coalesce(w.wind_speed_kmh, 0) AS wind_speed,
           coalesce(w.weather_code, 0) AS weather_code, w.ingest_timestamp AS weather_time
    FROM base b
    ASOF LEFT JOIN per_time w ON w.city_name = b.region_name AND w.ingest_timestamp <= b.measured_time
)
