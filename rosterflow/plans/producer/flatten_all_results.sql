SELECT request_id, result_index,
       full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM response_profiles
WHERE is_valid
