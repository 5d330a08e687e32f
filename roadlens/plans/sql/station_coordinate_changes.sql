, kept AS (
    SELECT * FROM station_points
    WHERE station_id IS NOT NULL AND latitude BETWEEN 59 AND 72 AND longitude BETWEEN 19 AND 33
),
pos AS (SELECT DISTINCT station_id, latitude, longitude FROM kept),
shift AS (
    SELECT a.station_id, max(sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude))) AS max_shift
    FROM pos a JOIN pos b ON a.station_id = b.station_id GROUP BY a.station_id
)
SELECT k.station_id, count(DISTINCT (k.latitude, k.longitude)) AS positions, count(DISTINCT k.ingest_timestamp) AS fetches,
       s.max_shift, min(k.ingest_timestamp) AS first_seen, max(k.ingest_timestamp) AS last_seen
FROM kept k JOIN shift s ON s.station_id = k.station_id
GROUP BY k.station_id, s.max_shift
HAVING count(DISTINCT (k.latitude, k.longitude)) >= 2
