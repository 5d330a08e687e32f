SELECT response_id, run_id, feed, city_name, status_code
FROM api_responses
WHERE (feed = 'weather' AND status_code = 200) OR (feed <> 'weather' AND status_code < 400)
