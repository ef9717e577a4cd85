SELECT request_id, location, legacy_location FROM valid_profiles
