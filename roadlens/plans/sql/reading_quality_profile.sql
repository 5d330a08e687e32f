SELECT station_id, count(*) AS rows,
       count(*) FILTER (WHERE sensor_value IS NULL) AS null_values,
       count(*) FILTER (WHERE measured_time IS NULL) AS null_times,
       count(*) FILTER (WHERE sensor_name IS NULL) AS null_names,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings d WHERE d.station_id IS NOT DISTINCT FROM r.station_id)) AS repeated_rows,
       min(measured_time) AS first_measured, max(measured_time) AS last_measured
FROM sensor_readings r
GROUP BY station_id
