SELECT *, CASE WHEN weather_impact + high_volume + unknown_congestion > 0
               THEN CAST(weather_impact AS DOUBLE) / (weather_impact + high_volume + unknown_congestion) END AS weather_share
FROM (
    SELECT region_name, count(*) AS rows,
           count(*) FILTER (WHERE probable_cause = 'WEATHER_IMPACT') AS weather_impact,
           count(*) FILTER (WHERE probable_cause = 'HIGH_VOLUME') AS high_volume,
           count(*) FILTER (WHERE probable_cause = 'UNKNOWN_CONGESTION') AS unknown_congestion,
           count(*) FILTER (WHERE probable_cause = 'NORMAL') AS normal
    FROM report GROUP BY region_name
)
