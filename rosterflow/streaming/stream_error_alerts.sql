WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, msg_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           coalesce(email, '') = '' AS is_bad
    FROM profile_messages
)
SELECT window_start, count(*) AS messages, count(*) FILTER (is_bad) AS bad_messages,
       bad_messages / messages AS bad_share,
       messages >= 10 AND bad_messages * 10 > messages AS alert
FROM windowed
GROUP BY window_start
