WITH counted AS (
    SELECT run_id, request_id, count(msg_offset) AS deliveries
    FROM valid_profiles AS profile LEFT JOIN profile_messages AS message
        ON message.email = profile.email
       AND regexp_replace(message.full_name, ' +', ' ', 'g')
         = regexp_replace(profile.full_name, ' +', ' ', 'g')
       AND msg_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
    GROUP BY run_id, request_id
)
SELECT run_id, count(*) AS expected, count(*) FILTER (deliveries = 0) AS lost,
       count(*) FILTER (deliveries = 1) AS delivered_once,
       count(*) FILTER (deliveries > 1) AS repeated,
       min(request_id) FILTER (deliveries = 0) AS first_lost_request
FROM counted
GROUP BY run_id
