SELECT * FROM sensor_readings
WHERE contains(sensor_name, '60MIN') AND (contains(sensor_name, 'KESKINOPEUS') OR contains(sensor_name, 'OHITUKSET'))
