SELECT region_name, count(*) AS stations,
       count(*) FILTER (WHERE traffic_status = 'CONGESTED') AS congested,
       count(*) FILTER (WHERE traffic_status = 'SLOW') AS slow,
       count(*) FILTER (WHERE traffic_status = 'FREE_FLOW') AS free_flow
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_time DESC) AS rn
    FROM report WHERE measured_time IS NOT NULL
)
WHERE rn = 1
GROUP BY region_name
