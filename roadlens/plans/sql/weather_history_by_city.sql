, once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingest_id) AS rn FROM weather_parsed) WHERE rn = 1
)
SELECT city_name, CAST(ingest_timestamp AS DATE) AS day, count(DISTINCT ingest_timestamp) AS batches,
       min(temperature_c) AS min_temp, max(temperature_c) AS max_temp, avg(temperature_c) AS mean_temp,
       sum(snowfall_cm) AS snow_total, max(wind_speed_kmh) AS max_wind
FROM once
GROUP BY city_name, CAST(ingest_timestamp AS DATE)
