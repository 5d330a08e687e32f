SELECT city_name, temperature_c, snowfall_cm, wind_speed_kmh, weather_code, ingest_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY ingest_timestamp DESC, ingest_id) AS rn
    FROM weather_parsed
    WHERE temperature_c IS NOT NULL OR snowfall_cm IS NOT NULL OR wind_speed_kmh IS NOT NULL OR weather_code IS NOT NULL
)
WHERE rn = 1
