WITH finished AS (
    SELECT * FROM consumer_offsets WHERE committed_at IS NOT NULL
)
SELECT msg_partition, msg_offset, msg_timestamp,
       full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM profile_messages AS message
WHERE msg_offset < (
    SELECT max(until_offset) FROM finished
    WHERE finished.msg_partition = message.msg_partition
      AND checkpoint_id = (SELECT max(checkpoint_id) FROM consumer_offsets)
) AND NOT EXISTS (
    SELECT 1 FROM finished
    WHERE finished.msg_partition = message.msg_partition
      AND from_offset <= msg_offset AND msg_offset < until_offset
)
