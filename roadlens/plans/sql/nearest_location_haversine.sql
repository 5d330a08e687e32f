, pairs AS (
    SELECT s.station_id, l.city_name,
           2 * 6371.0 * asin(sqrt(least(greatest(
               pow(sin((radians(l.w_lat) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(l.w_lat)) * pow(sin((radians(l.w_lon) - radians(s.longitude)) / 2), 2),
           0), 1))) AS dist_km
    FROM stations s CROSS JOIN locations l
)
SELECT station_id, city_name, dist_km
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY round(dist_km, 9), city_name) AS rn FROM pairs
)
WHERE rn = 1
