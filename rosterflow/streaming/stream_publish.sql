SELECT full_name, gender, location, city, country, postcode, postcode_is_number,
       latitude, longitude, email
FROM valid_profiles
