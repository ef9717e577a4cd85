SELECT msg_partition, msg_offset, concat_ws(',',
    if(full_name IS NULL, 'full_name', NULL),
    if(gender IS NULL, 'gender', NULL),
    if(location IS NULL, 'location', NULL),
    if(city IS NULL, 'city', NULL),
    if(country IS NULL, 'country', NULL),
    if(postcode IS NULL, 'postcode', NULL),
    if(latitude IS NULL, 'latitude', NULL),
    if(longitude IS NULL, 'longitude', NULL),
    if(email IS NULL, 'email', NULL)) AS null_fields
FROM profile_messages
