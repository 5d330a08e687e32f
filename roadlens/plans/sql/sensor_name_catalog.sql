SELECT sensor_name, unit, count(*) AS rows, count(DISTINCT station_id) AS stations,
       contains(sensor_name, '60MIN') AND (contains(sensor_name, 'KESKINOPEUS') OR contains(sensor_name, 'OHITUKSET')) AS selected,
       contains(sensor_name, 'KESKINOPEUS') AS is_speed,
       contains(sensor_name, 'OHITUKSET') AS is_volume
FROM sensor_readings
WHERE sensor_name IS NOT NULL
GROUP BY sensor_name, unit
