WITH paused AS (
    SELECT *, epoch_us(msg_timestamp) - epoch_us(lag(msg_timestamp) OVER in_order) > 1800000000
              AS after_pause
    FROM keyed_messages
    WINDOW in_order AS (PARTITION BY email ORDER BY recency DESC)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY recency DESC) AS burst
    FROM paused
)
SELECT email, min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at, count(*) AS messages,
       sum(octet_length(msg_value))::BIGINT AS value_bytes
FROM numbered
GROUP BY email, burst
HAVING count(*) >= 3
