WITH bounds AS (
    SELECT msg_partition,
           min(msg_offset) FILTER (msg_timestamp >= TIMESTAMP '2024-09-18') AS start_offset,
           min(msg_offset) FILTER (msg_timestamp >= TIMESTAMP '2024-09-20') AS end_offset
    FROM profile_messages
    GROUP BY msg_partition
)
SELECT msg_partition, msg_offset, msg_timestamp,
       full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM profile_messages JOIN bounds USING (msg_partition)
WHERE msg_offset >= start_offset AND (end_offset IS NULL OR msg_offset < end_offset)
