, tf AS (
    SELECT row_number() OVER () AS rid, ingest_id, ingest_timestamp, raw_payload,
           CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j
    FROM traffic_fetches
),
tst AS (SELECT rid, unnest(json_extract(j, '$.stations[*]')) AS st FROM tf WHERE json_type(j, '$.stations') = 'ARRAY'),
tsv AS (SELECT rid, unnest(json_extract(st, '$.sensorValues[*]')) AS sv FROM tst WHERE json_type(st, '$.sensorValues') = 'ARRAY'),
per_row AS (
    SELECT rid, count(*) AS readings,
           count(DISTINCT date_trunc('hour', TRY_CAST(json_extract_string(sv, '$.measuredTime') AS TIMESTAMPTZ)))
               FILTER (WHERE json_type(sv, '$.measuredTime') = 'VARCHAR') AS distinct_hours
    FROM tsv GROUP BY rid
)
SELECT ingest_id, ingest_timestamp, CAST(octet_length(encode(raw_payload)) AS BIGINT) AS payload_bytes,
       CAST(CASE WHEN json_type(j, '$.stations') = 'ARRAY' THEN json_array_length(j, '$.stations') ELSE 0 END AS BIGINT) AS stations,
       coalesce(readings, 0) AS readings, coalesce(distinct_hours, 0) AS distinct_hours
FROM tf LEFT JOIN per_row USING (rid)
