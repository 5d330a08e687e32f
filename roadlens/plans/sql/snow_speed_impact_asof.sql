SELECT region_name, snowfall > 0 AS snowy, count(*) AS rows, avg(CAST(avg_speed_kmh AS DOUBLE)) AS mean_speed,
       avg(CASE WHEN avg_speed_kmh < 60 THEN 1.0 ELSE 0.0 END) AS congested_share
FROM enriched_asof
WHERE avg_speed_kmh > 0 AND avg_speed_kmh < 150
GROUP BY region_name, snowfall > 0
