, newest AS (SELECT max(ingest_timestamp) AS t FROM weather_fetches),
per_city AS (
    SELECT city_name,
           max(ingest_timestamp) FILTER (WHERE temperature_c IS NOT NULL OR snowfall_cm IS NOT NULL OR wind_speed_kmh IS NOT NULL OR weather_code IS NOT NULL) AS last_usable,
           bool_or(ingest_timestamp = (SELECT t FROM newest)) AS in_newest
    FROM weather_parsed GROUP BY city_name
)
SELECT l.city_name, (SELECT t FROM newest) AS newest_batch, p.last_usable, coalesce(p.in_newest, false) AS in_newest,
       CAST(trunc((epoch_us((SELECT t FROM newest)) - epoch_us(p.last_usable)) / 60000000) AS BIGINT) AS stale_minutes
FROM locations l LEFT JOIN per_city p ON p.city_name = l.city_name
