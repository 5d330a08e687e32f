, labelled AS (
    SELECT w.ingest_id, w.city_name, w.ingest_timestamp,
           CASE WHEN w.j IS NULL THEN 'unparseable'
                WHEN json_type(w.j, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'no_current'
                WHEN p.forecast_time IS NULL OR p.temperature_c IS NULL OR p.wind_speed_kmh IS NULL
                     OR p.snowfall_cm IS NULL OR p.rain_mm IS NULL OR p.weather_code IS NULL THEN 'partial'
                ELSE 'ok' END AS status
    FROM (SELECT row_number() OVER () AS rid, * FROM weather_json) w
    JOIN (SELECT row_number() OVER () AS rid, * FROM weather_parsed) p USING (rid)
)
SELECT * FROM labelled WHERE status <> 'ok'
