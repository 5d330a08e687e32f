SELECT region_name, CAST(measured_time AS DATE) AS day, count(*) AS rows, count(DISTINCT station_id) AS stations,
       sum(total_volume_cars) AS volume
FROM enriched
GROUP BY region_name, CAST(measured_time AS DATE)
