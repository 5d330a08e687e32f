SELECT ingest_timestamp, city_name, forecast_time, temperature_c, wind_speed_kmh, snowfall_cm, rain_mm, weather_code
FROM weather_parsed
