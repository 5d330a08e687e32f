SELECT station_id, longitude, latitude
FROM station_points
WHERE latitude BETWEEN 59 AND 72 AND longitude BETWEEN 19 AND 33
