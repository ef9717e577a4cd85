SELECT request_id, msg_offset IS NOT NULL AS delivered, msg_partition, msg_offset,
       (epoch_us(msg_timestamp) - epoch_us(fetched_at)) // 1000 AS delay_ms
FROM valid_profiles AS profile LEFT JOIN profile_messages AS message
    ON message.email = profile.email AND message.city = profile.city
   AND msg_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY msg_timestamp, msg_partition, msg_offset
) = 1
