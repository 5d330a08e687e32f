, fetches AS (
    SELECT t AS fetch_time, lag(t) OVER (ORDER BY t) AS prev_time
    FROM (SELECT DISTINCT ingest_timestamp AS t FROM station_fetches)
),
pos AS (
    SELECT ingest_timestamp, station_id, min((latitude, longitude)) AS p
    FROM station_points
    WHERE station_id IS NOT NULL AND latitude BETWEEN 59 AND 72 AND longitude BETWEEN 19 AND 33
    GROUP BY ingest_timestamp, station_id
),
cur AS (
    SELECT f.fetch_time, p.station_id, p.p FROM fetches f JOIN pos p ON p.ingest_timestamp = f.fetch_time
    WHERE f.prev_time IS NOT NULL
),
before AS (
    SELECT f.fetch_time, p.station_id, p.p FROM fetches f JOIN pos p ON p.ingest_timestamp = f.prev_time
)
SELECT coalesce(c.fetch_time, b.fetch_time) AS fetch_time, coalesce(c.station_id, b.station_id) AS station_id,
       CASE WHEN b.p IS NULL THEN 'added' WHEN c.p IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM cur c FULL OUTER JOIN before b ON c.fetch_time = b.fetch_time AND c.station_id = b.station_id
WHERE b.p IS NULL OR c.p IS NULL OR b.p <> c.p
