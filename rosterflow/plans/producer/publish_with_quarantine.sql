SELECT 'published' AS outcome, NULL::BIGINT AS request_id, full_name, gender, location, city,
       country, postcode, postcode_is_number, latitude, longitude, email
FROM valid_profiles
UNION ALL BY NAME
SELECT 'quarantined' AS outcome, request_id FROM first_profiles WHERE NOT is_valid
