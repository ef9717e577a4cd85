WITH messages AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS stamped
    FROM topic_messages
    WHERE topic = 'user_data'
), day_ends AS (
    SELECT msg_partition, unnest((SELECT list(DISTINCT stamped::DATE) FROM messages)) AS utc_day
    FROM (SELECT DISTINCT msg_partition FROM messages)
), progress AS (
    SELECT *, (
        SELECT until_offset FROM consumer_offsets AS log
        WHERE log.msg_partition = day_ends.msg_partition
          AND make_timestamp(epoch_us(committed_at)) < utc_day + 1
        ORDER BY committed_at DESC, checkpoint_id DESC, batch_id DESC
        LIMIT 1
    ) AS committed_offset
    FROM day_ends
)
SELECT utc_day, progress.msg_partition, committed_offset,
       count(stamped) AS backlog, min(stamped) AS oldest_waiting
FROM progress LEFT JOIN messages
    ON messages.msg_partition = progress.msg_partition AND stamped < utc_day + 1
   AND msg_offset >= coalesce(committed_offset, msg_offset)
GROUP BY ALL
