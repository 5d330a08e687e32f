SELECT region_name, match_hour, count(*) AS rows,
       count(*) FILTER (WHERE traffic_status = 'CONGESTED') AS congested,
       count(*) FILTER (WHERE traffic_status = 'SLOW') AS slow,
       count(*) FILTER (WHERE traffic_status = 'FREE_FLOW') AS free_flow,
       avg(CAST(avg_speed_kmh AS DOUBLE)) AS mean_speed,
       sum(total_volume_cars) AS total_volume
FROM report
GROUP BY region_name, match_hour
