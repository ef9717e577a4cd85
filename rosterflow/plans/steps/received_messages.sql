SELECT topic, msg_timestamp, msg_partition, msg_offset, octet_length(msg_value) AS value_bytes
FROM profile_messages
