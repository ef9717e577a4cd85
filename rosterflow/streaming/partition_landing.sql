SELECT DISTINCT make_timestamp(epoch_us(fetched_at))::DATE AS utc_day, request_id, run_id,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at, http_status, elapsed_ms,
       sha256(body) AS body_sha256
FROM api_responses
