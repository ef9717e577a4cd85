SELECT request_id, full_name, gender, location, city, country, postcode, latitude, longitude, email
FROM valid_profiles
