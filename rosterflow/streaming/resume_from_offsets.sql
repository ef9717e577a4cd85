WITH starts AS (
    SELECT msg_partition, max(until_offset) AS start_offset
    FROM consumer_offsets
    WHERE committed_at IS NOT NULL
      AND checkpoint_id = (SELECT max(checkpoint_id) FROM consumer_offsets)
    GROUP BY msg_partition
)
SELECT msg_partition, msg_offset,
       full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM profile_messages LEFT JOIN starts USING (msg_partition)
WHERE start_offset IS NULL OR msg_offset >= start_offset
