SELECT region_name, CAST(rnk AS INTEGER) AS rank, match_hour, mean_speed, rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY mean_speed, match_hour) AS rnk
    FROM (
        SELECT region_name, match_hour, avg(CAST(avg_speed_kmh AS DOUBLE)) AS mean_speed, count(*) AS rows
        FROM report WHERE match_hour IS NOT NULL GROUP BY region_name, match_hour
    )
)
WHERE rnk <= 3
