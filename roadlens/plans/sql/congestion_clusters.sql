, members AS (
    SELECT DISTINCT r.match_hour, r.station_id, s.latitude, s.longitude
    FROM report r JOIN stations s ON s.station_id = r.station_id
    WHERE r.traffic_status = 'CONGESTED' AND r.match_hour IS NOT NULL
),
links AS (
    SELECT a.match_hour, a.station_id AS src, b.station_id AS dst
    FROM members a JOIN members b ON a.match_hour = b.match_hour AND a.station_id <> b.station_id
    WHERE sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude) + (a.longitude - b.longitude) * (a.longitude - b.longitude)) <= 0.1
),
reach AS (
    WITH RECURSIVE walk(match_hour, station_id, seen) AS (
        SELECT match_hour, station_id, station_id FROM members
        UNION
        SELECT w.match_hour, l.dst, w.seen FROM walk w JOIN links l ON l.match_hour = w.match_hour AND l.src = w.station_id
    )
    SELECT match_hour, station_id, min(seen) AS cluster_id FROM walk GROUP BY match_hour, station_id
)
SELECT match_hour, station_id, cluster_id,
       count(*) OVER (PARTITION BY match_hour, cluster_id) AS cluster_size
FROM reach
