SELECT station_id, count(*) AS rows,
       count(*) FILTER (WHERE contains(sensor_name, '60MIN') AND (contains(sensor_name, 'KESKINOPEUS') OR contains(sensor_name, 'OHITUKSET'))) AS selected_rows,
       min(measured_time) AS first_measured, max(measured_time) AS last_measured
FROM sensor_readings
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
