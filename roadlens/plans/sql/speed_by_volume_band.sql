SELECT region_name, CAST(floor(total_volume_cars / 100) * 100 AS BIGINT) AS volume_band, count(*) AS rows,
       avg(CAST(avg_speed_kmh AS DOUBLE)) AS mean_speed,
       avg(CASE WHEN traffic_status = 'CONGESTED' THEN 1.0 ELSE 0.0 END) AS congested_share
FROM report
WHERE total_volume_cars IS NOT NULL
GROUP BY region_name, CAST(floor(total_volume_cars / 100) * 100 AS BIGINT)
