SELECT request_id, full_name, legacy_full_name FROM valid_profiles
