-- readings from _payloads.sql
, pairs AS (
    SELECT region_name, unnest([
        {'label': 'traffic_status', 'old_value': traffic_status, 'new_value': traffic_status},
        {'label': 'road_condition', 'old_value': road_condition, 'new_value': road_condition},
        {'label': 'wind_warning', 'old_value': wind_warning, 'new_value': wind_warning},
        {'label': 'probable_cause', 'old_value': probable_cause, 'new_value':
            CASE WHEN avg_speed_kmh < 60 AND road_condition = 'ICY_COLD' THEN 'WEATHER_IMPACT' ELSE probable_cause END}
    ]) AS pair
    FROM report
)
SELECT region_name, pair.label AS label, pair.old_value AS old_value, pair.new_value AS new_value, count(*) AS rows
FROM pairs GROUP BY ALL
