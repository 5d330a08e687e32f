SELECT DISTINCT region_name, temperature
FROM enriched
WHERE region_name IN (SELECT city_name FROM locations)
