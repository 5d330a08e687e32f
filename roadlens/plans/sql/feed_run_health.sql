SELECT run_id, min(feed) AS feed, min(run_started_at) AS run_started_at, count(*) AS requests,
       count(*) FILTER (WHERE (feed = 'weather' AND status_code = 200) OR (feed <> 'weather' AND status_code < 400)) AS landed,
       count(*) FILTER (WHERE status_code = 429) AS throttled,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499 AND status_code <> 429) AS client_errors,
       count(*) FILTER (WHERE status_code IS NULL) AS no_response,
       CAST(trunc(max((epoch_us(received_at) - epoch_us(run_started_at)) / 1000)) AS BIGINT) AS max_latency_ms,
       count(*) FILTER (WHERE (feed = 'weather' AND status_code = 200) OR (feed <> 'weather' AND status_code < 400)) = 0 AS all_failed
FROM api_responses
GROUP BY run_id
