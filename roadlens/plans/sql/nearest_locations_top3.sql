SELECT station_id, CAST(rnk AS INTEGER) AS rank, city_name, dist_score
FROM (
    SELECT s.station_id, l.city_name,
           sqrt((s.latitude - l.w_lat) * (s.latitude - l.w_lat) + (s.longitude - l.w_lon) * (s.longitude - l.w_lon)) AS dist_score,
           row_number() OVER (
               PARTITION BY s.station_id
               ORDER BY sqrt((s.latitude - l.w_lat) * (s.latitude - l.w_lat) + (s.longitude - l.w_lon) * (s.longitude - l.w_lon)), l.city_name
           ) AS rnk
    FROM stations s CROSS JOIN locations l
)
WHERE rnk <= 3
