SELECT topic, make_timestamp(epoch_us(msg_timestamp))::DATE AS utc_day, count(*) AS messages,
       count(msg_key) AS keyed, count(*) FILTER (msg_value IS NULL) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(sum(('0x' || left(sha256(msg_value), 8))::BIGINT), 0)::BIGINT AS checksum
FROM topic_messages
GROUP BY topic, utc_day
