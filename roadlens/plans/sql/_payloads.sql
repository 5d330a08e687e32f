traffic_json AS (
    SELECT ingest_timestamp, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j FROM traffic_fetches
),
traffic_stations AS (
    SELECT ingest_timestamp, unnest(json_extract(j, '$.stations[*]')) AS st FROM traffic_json WHERE json_type(j, '$.stations') = 'ARRAY'
),
traffic_values AS (
    SELECT ingest_timestamp, st, unnest(json_extract(st, '$.sensorValues[*]')) AS sv
    FROM traffic_stations WHERE json_type(st, '$.sensorValues') = 'ARRAY'
),
readings AS (
    SELECT
        CASE WHEN json_type(st, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(st, '$.id') AS BIGINT) END AS station_id,
        CASE WHEN json_type(sv, '$.name') = 'VARCHAR' THEN json_extract_string(sv, '$.name') END AS sensor_name,
        CASE WHEN json_type(sv, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(sv, '$.value') AS DOUBLE) END AS sensor_value,
        CASE WHEN json_type(sv, '$.measuredTime') = 'VARCHAR' THEN TRY_CAST(json_extract_string(sv, '$.measuredTime') AS TIMESTAMPTZ) END AS measured_time
    FROM traffic_values
),
