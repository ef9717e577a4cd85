SELECT email, legacy_full_name AS full_name, gender, legacy_location AS location, city, country,
       stored_postcode AS postcode, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude
FROM valid_profiles
WHERE email <> ''
QUALIFY row_number() OVER (PARTITION BY email ORDER BY fetched_at DESC, request_id DESC) = 1
