SELECT city_name,
       'https://api.open-meteo.com/v1/forecast?latitude=' || CAST(w_lat AS VARCHAR) || '&longitude=' || CAST(w_lon AS VARCHAR)
       || '&current=temperature_2m,precipitation,rain,snowfall,weather_code,wind_speed_10m&wind_speed_unit=kmh&timezone=auto' AS url
FROM locations
