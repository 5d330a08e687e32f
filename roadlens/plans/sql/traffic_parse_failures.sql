, tf AS (
    SELECT row_number() OVER () AS rid, ingest_id, ingest_timestamp,
           CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j
    FROM traffic_fetches
),
tst AS (SELECT rid, unnest(json_extract(j, '$.stations[*]')) AS st FROM tf WHERE json_type(j, '$.stations') = 'ARRAY'),
tsv AS (SELECT rid, unnest(json_extract(st, '$.sensorValues[*]')) AS sv FROM tst WHERE json_type(st, '$.sensorValues') = 'ARRAY'),
per_row AS (
    SELECT rid, count(*) AS readings,
           count(*) FILTER (WHERE json_type(sv, '$.value') IS NULL OR json_type(sv, '$.value') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS null_values,
           count(*) FILTER (WHERE json_type(sv, '$.measuredTime') IS DISTINCT FROM 'VARCHAR'
                            OR TRY_CAST(json_extract_string(sv, '$.measuredTime') AS TIMESTAMPTZ) IS NULL) AS bad_times
    FROM tsv GROUP BY rid
),
labelled AS (
    SELECT ingest_id, ingest_timestamp,
           CASE WHEN j IS NULL THEN 'unparseable'
                WHEN coalesce(readings, 0) = 0 THEN 'no_readings'
                WHEN null_values > 0 OR bad_times > 0 THEN 'partial'
                ELSE 'ok' END AS status,
           coalesce(readings, 0) AS readings, coalesce(null_values, 0) AS null_values, coalesce(bad_times, 0) AS bad_times
    FROM tf LEFT JOIN per_row USING (rid)
)
SELECT * FROM labelled WHERE status <> 'ok'
