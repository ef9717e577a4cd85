WITH steps AS (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER in_sequence - 1, 0) AS skipped,
           epoch_us(max(msg_timestamp) OVER in_sequence) - epoch_us(msg_timestamp) AS lateness_us
    FROM topic_messages
    WINDOW in_sequence AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
       count(*) FILTER (lateness_us > 600000000) AS late_messages,
       max(lateness_us) // 1000 AS max_lateness_ms
FROM steps
GROUP BY topic, msg_partition
