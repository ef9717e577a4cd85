SELECT request_id, gender, city, country, email FROM first_profiles
