, both_feeds AS (
    SELECT 'traffic' AS feed, ingest_id, ingest_timestamp, raw_payload, 'stations' AS member FROM traffic_fetches
    UNION ALL
    SELECT 'stations', ingest_id, ingest_timestamp, raw_payload, 'features' FROM station_fetches
),
checked AS (
    SELECT feed, ingest_id, ingest_timestamp, member, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j
    FROM both_feeds
)
SELECT feed, ingest_id, ingest_timestamp,
       CASE WHEN json_type(j, '$.' || member) = 'ARRAY' AND json_array_length(j, '$.' || member) > 0
            THEN CAST(json_extract(j, '$.' || member || '[0]') AS VARCHAR) END AS first_record
FROM checked
