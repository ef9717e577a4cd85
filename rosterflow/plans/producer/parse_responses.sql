SELECT request_id, n_results, title, first_name, last_name, gender, street_number, street_name,
       city, country, postcode, postcode_is_number, latitude, longitude, email
FROM first_profiles
