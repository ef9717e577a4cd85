SELECT request_id, latitude, longitude FROM first_profiles
