, congested_hours AS (
    SELECT DISTINCT station_id, match_hour FROM report
    WHERE traffic_status = 'CONGESTED' AND match_hour IS NOT NULL
),
islands AS (
    SELECT station_id, match_hour,
           epoch(match_hour) / 3600 - row_number() OVER (PARTITION BY station_id ORDER BY match_hour) AS grp
    FROM congested_hours
),
station_region AS (
    SELECT station_id, min(region_name) AS region_name FROM report GROUP BY station_id
)
SELECT i.station_id, min(match_hour) AS episode_start, max(match_hour) AS episode_end, count(*) AS hours, r.region_name
FROM islands i JOIN station_region r ON r.station_id = i.station_id
GROUP BY i.station_id, grp, r.region_name
