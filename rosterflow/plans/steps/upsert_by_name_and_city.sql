SELECT full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM profile_messages
WHERE full_name <> '' AND city <> ''
QUALIFY row_number() OVER (
    PARTITION BY full_name, city ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
