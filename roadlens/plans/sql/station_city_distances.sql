SELECT s.station_id, l.city_name,
       sqrt((s.latitude - l.w_lat) * (s.latitude - l.w_lat) + (s.longitude - l.w_lon) * (s.longitude - l.w_lon)) AS dist_score
FROM stations s CROSS JOIN locations l
