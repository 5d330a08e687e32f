, station_hours AS (
    SELECT station_id, match_hour, min(region_name) AS region_name, avg(CAST(avg_speed_kmh AS DOUBLE)) AS speed,
           bool_or(traffic_status = 'CONGESTED') AS congested
    FROM report WHERE match_hour IS NOT NULL
    GROUP BY station_id, match_hour
),
roads AS (
    SELECT station_id, road_number FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY valid_from DESC NULLS LAST, road_number) AS rn
        FROM station_roads WHERE road_number IS NOT NULL
    ) WHERE rn = 1
)
SELECT road_number, count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       count(*) FILTER (congested) AS congested_hours, count(*) FILTER (congested) / count(*) AS congested_share
FROM station_hours LEFT JOIN roads USING (station_id)
GROUP BY road_number
