, members AS (
    SELECT DISTINCT station_id, match_hour, region_name, latitude, longitude
    FROM report WHERE traffic_status = 'CONGESTED' AND match_hour IS NOT NULL
),
links AS (
    SELECT a.station_id, a.match_hour, b.station_id AS other_station, b.match_hour AS other_hour
    FROM members a JOIN members b ON b.match_hour BETWEEN a.match_hour - INTERVAL 1 HOUR AND a.match_hour + INTERVAL 1 HOUR
    WHERE sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2) <= 0.1
),
walk AS (
    WITH RECURSIVE walk(station_id, match_hour, first_hour, first_station) AS (
        SELECT station_id, match_hour, match_hour, station_id FROM members
        UNION
        SELECT l.other_station, l.other_hour, w.first_hour, w.first_station
        FROM walk w JOIN links l ON l.station_id = w.station_id AND l.match_hour = w.match_hour
    )
    SELECT station_id, match_hour, min((first_hour, first_station)) AS jam FROM walk GROUP BY station_id, match_hour
),
hours AS (
    SELECT jam, match_hour, count(*) AS members FROM walk GROUP BY jam, match_hour
),
peaks AS (
    SELECT jam, match_hour, members, row_number() OVER (PARTITION BY jam ORDER BY members DESC, match_hour) AS place FROM hours
)
SELECT min(w.match_hour) AS first_hour, w.jam[2] AS origin_station, max(w.match_hour) AS last_hour,
       min(m.region_name) FILTER (m.station_id = w.jam[2]) AS region_name, count(DISTINCT w.station_id) AS stations,
       count(*) AS station_hours, any_value(p.match_hour) AS peak_hour, any_value(p.members) AS peak_stations
FROM walk w
JOIN members m ON m.station_id = w.station_id AND m.match_hour = w.match_hour
JOIN peaks p ON p.jam = w.jam AND p.place = 1
GROUP BY w.jam
