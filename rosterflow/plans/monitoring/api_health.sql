WITH ranked AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, request_id, http_status, elapsed_ms,
           is_valid, count(elapsed_ms) OVER (PARTITION BY hour_start) AS timed,
           row_number() OVER (PARTITION BY hour_start ORDER BY elapsed_ms NULLS LAST) AS place
    FROM first_profiles
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM ranked
)
SELECT hour_start, count(request_id) AS requests,
       count(request_id) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
       count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT is_valid) AS unusable,
       max(elapsed_ms) FILTER (place = (50 * timed + 99) // 100) AS p50_ms,
       max(elapsed_ms) FILTER (place = (95 * timed + 99) // 100) AS p95_ms
FROM hours LEFT JOIN ranked USING (hour_start)
GROUP BY hour_start
