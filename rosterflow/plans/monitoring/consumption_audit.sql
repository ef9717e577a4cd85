WITH reads AS (
    SELECT message.msg_partition, msg_offset, count(committed_at) AS times_read,
           (epoch_us(min(committed_at)) - epoch_us(msg_timestamp)) / 1e6 AS wait_s
    FROM topic_messages AS message LEFT JOIN consumer_offsets AS log
        ON log.msg_partition = message.msg_partition
       AND from_offset <= msg_offset AND msg_offset < until_offset
    WHERE topic = 'user_data'
    GROUP BY message.msg_partition, msg_offset, msg_timestamp
)
SELECT msg_partition, times_read, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM reads
GROUP BY msg_partition, times_read
