SELECT 'user_data' AS topic, make_timestamp(epoch_us(sent_at)) AS msg_timestamp,
       full_name, gender, location, city, country, postcode,
       if(isfinite(latitude), latitude, NULL) AS latitude,
       if(isfinite(longitude), longitude, NULL) AS longitude, email
FROM (SELECT DISTINCT * FROM profile_archive)
