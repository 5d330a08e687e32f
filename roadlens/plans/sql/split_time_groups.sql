, split AS (
    SELECT *, CASE WHEN avg_speed_kmh IS NOT NULL THEN 'speed_only' ELSE 'volume_only' END AS kind
    FROM metrics
    WHERE (avg_speed_kmh IS NULL) <> (total_volume_cars IS NULL)
)
SELECT s.measured_time, s.station_id, s.kind, s.avg_speed_kmh, s.total_volume_cars,
       (SELECT CAST(trunc(min(abs(epoch_us(o.measured_time) - epoch_us(s.measured_time))) / 1000000) AS BIGINT)
        FROM metrics o
        WHERE o.station_id = s.station_id
          AND ((s.kind = 'speed_only' AND o.total_volume_cars IS NOT NULL)
               OR (s.kind = 'volume_only' AND o.avg_speed_kmh IS NOT NULL))) AS gap_seconds
FROM split s
