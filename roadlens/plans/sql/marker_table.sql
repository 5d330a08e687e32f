, newest AS (
    SELECT measured_time, station_id, latitude, longitude, region_name, avg_speed_kmh, total_volume_cars,
           traffic_status, probable_cause, road_condition, temperature
    FROM report
    WHERE latitude IS NOT NULL
    ORDER BY measured_time DESC NULLS LAST, station_id
    LIMIT 1000
),
texts AS (
    SELECT *,
           CAST(CAST(avg_speed_kmh AS DECIMAL(38, 1)) AS VARCHAR) AS speed_text,
           replace(replace(replace(replace(replace(region_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS region_html,
           replace(replace(replace(replace(replace(traffic_status, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS status_html,
           replace(replace(replace(replace(replace(road_condition, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS road_html,
           replace(replace(replace(replace(replace(probable_cause, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS cause_html
    FROM newest
)
SELECT measured_time, station_id, latitude, longitude, region_name, avg_speed_kmh, total_volume_cars,
       traffic_status, probable_cause, road_condition, temperature,
       CASE traffic_status WHEN 'CONGESTED' THEN '#ff3333' WHEN 'SLOW' THEN '#ff9933' ELSE '#33cc33' END AS color,
       CASE WHEN 2.0 + CAST(total_volume_cars AS DOUBLE) / 200.0 > 15.0 THEN 15.0
            ELSE 2.0 + CAST(total_volume_cars AS DOUBLE) / 200.0 END AS radius,
       coalesce(region_name, 'n/a') || ': ' || coalesce(speed_text, 'n/a') || ' km/h' AS tooltip,
       '<b>Region:</b> ' || coalesce(region_html, 'n/a') || '<br>'
       || '<b>Status:</b> ' || coalesce(status_html, 'n/a') || '<br>'
       || '<b>Speed:</b> ' || coalesce(speed_text, 'n/a') || ' km/h<br>'
       || '<b>Volume:</b> ' || coalesce(CAST(total_volume_cars AS VARCHAR), 'n/a') || ' cars<br>'
       || '<hr><b>Condition:</b> ' || coalesce(road_html, 'n/a')
       || ' (' || coalesce(CAST(temperature AS VARCHAR), 'n/a') || ' &deg;C)<br>'
       || '<b>Reason:</b> ' || coalesce(cause_html, 'n/a') AS popup
FROM texts
