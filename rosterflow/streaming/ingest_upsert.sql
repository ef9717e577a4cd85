SELECT email, full_name, gender, location, city, country, postcode, latitude, longitude,
       msg_timestamp, msg_partition, msg_offset
FROM keyed_messages
WHERE recency = 1
