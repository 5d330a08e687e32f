, hours AS (
    SELECT station_id, match_hour, avg(CAST(avg_speed_kmh AS DOUBLE)) AS speed
    FROM report WHERE match_hour IS NOT NULL GROUP BY station_id, match_hour
),
usual AS (
    SELECT station_id, hour(match_hour) AS clock, avg(speed) AS speed FROM hours GROUP BY ALL
),
days AS (
    SELECT h.station_id, CAST(h.match_hour AS DATE) AS day, avg(h.speed - u.speed) AS value
    FROM hours h JOIN usual u ON u.station_id = h.station_id AND u.clock = hour(h.match_hour)
    GROUP BY h.station_id, CAST(h.match_hour AS DATE)
),
splits AS (
    SELECT s.station_id, s.day, count(*) AS days, avg(d.value) FILTER (d.day >= s.day) - avg(d.value) FILTER (d.day < s.day) AS change_kmh,
           var_pop(d.value) FILTER (d.day < s.day) * count(*) FILTER (d.day < s.day)
           + var_pop(d.value) FILTER (d.day >= s.day) * count(*) FILTER (d.day >= s.day) AS rest,
           var_pop(d.value) * count(*) AS whole
    FROM days s JOIN days d ON d.station_id = s.station_id
    GROUP BY s.station_id, s.day
    HAVING count(*) FILTER (d.day < s.day) >= 7 AND count(*) FILTER (d.day >= s.day) >= 7
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) AS place
    FROM splits s WHERE rest < (SELECT min(rest) FROM splits o WHERE o.station_id = s.station_id) + 1e-9
)
SELECT station_id, days, day AS changed_on, change_kmh, CASE WHEN whole >= 1e-9 THEN 1 - rest / whole END AS explained
FROM best WHERE place = 1
