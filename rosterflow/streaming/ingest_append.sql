SELECT msg_partition, msg_offset,
       full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM profile_messages
