SELECT b.ingest_timestamp, count(*) AS rows,
       count(DISTINCT b.city_name) FILTER (WHERE b.city_name IN (SELECT city_name FROM locations)) AS located,
       (SELECT count(*) FROM locations) - count(DISTINCT b.city_name) FILTER (WHERE b.city_name IN (SELECT city_name FROM locations)) AS missing,
       count(DISTINCT b.city_name) FILTER (WHERE b.city_name NOT IN (SELECT city_name FROM locations)) AS unknown_names,
       count(*) - count(DISTINCT b.city_name) AS repeated_rows,
       count(*) FILTER (WHERE temperature_c IS NULL AND wind_speed_kmh IS NULL AND snowfall_cm IS NULL AND rain_mm IS NULL AND weather_code IS NULL) AS unparsed
FROM weather_parsed b
GROUP BY b.ingest_timestamp
