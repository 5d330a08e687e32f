, station_hours AS (
    SELECT station_id, match_hour, min(region_name) AS region_name, avg(CAST(avg_speed_kmh AS DOUBLE)) AS speed,
           bool_or(traffic_status = 'CONGESTED') AS congested
    FROM report WHERE match_hour IS NOT NULL
    GROUP BY station_id, match_hour
)
SELECT h.station_id, h.match_hour, any_value(h.region_name) AS region_name, any_value(h.speed) AS speed,
       avg(p.speed) AS usual_speed, count(p.station_id) AS other_days, count(*) FILTER (p.congested) AS congested_days
FROM station_hours h
LEFT JOIN station_hours p
  ON p.station_id = h.station_id AND p.match_hour <> h.match_hour AND hour(p.match_hour) = hour(h.match_hour)
WHERE h.congested
GROUP BY h.station_id, h.match_hour
