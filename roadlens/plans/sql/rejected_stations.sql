SELECT ingest_id, ingest_timestamp, NULL::BIGINT AS station_id, NULL::DOUBLE AS longitude, NULL::DOUBLE AS latitude,
       'unparseable_payload' AS reason
FROM station_fetches
WHERE NOT json_valid(raw_payload) OR json_type(CASE WHEN json_valid(raw_payload) THEN raw_payload END, '$.features') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT ingest_id, ingest_timestamp, station_id, longitude, latitude,
       CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'no_coordinates' ELSE 'outside_box' END
FROM station_points
WHERE longitude IS NULL OR latitude IS NULL OR NOT (latitude BETWEEN 59 AND 72 AND longitude BETWEEN 19 AND 33)
