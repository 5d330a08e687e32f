SELECT region_name, CAST(rnk AS INTEGER) AS rank, station_id, congested_rows
FROM (
    SELECT region_name, station_id, congested_rows,
           row_number() OVER (PARTITION BY region_name ORDER BY congested_rows DESC, station_id) AS rnk
    FROM (
        SELECT region_name, station_id, count(*) AS congested_rows
        FROM report WHERE traffic_status = 'CONGESTED' GROUP BY region_name, station_id
    )
)
WHERE rnk <= 10
